-- uses: plays
WITH audiences AS (
    SELECT artist_id, listener_id, count(*) OVER (PARTITION BY artist_id) AS size
    FROM plays
    WHERE artist_id IS NOT NULL
    GROUP BY artist_id, listener_id
)
SELECT a.artist_id,
    (row_number() OVER (PARTITION BY a.artist_id ORDER BY count(*) DESC, b.artist_id))::INT AS rank,
    b.artist_id AS other_artist_id, count(*) AS shared_listeners,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.listener_id = b.listener_id AND a.artist_id <> b.artist_id
GROUP BY a.artist_id, b.artist_id, a.size, b.size
HAVING count(*) >= 3
QUALIFY rank <= 10
