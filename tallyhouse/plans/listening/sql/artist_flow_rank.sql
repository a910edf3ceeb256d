-- uses: plays
WITH RECURSIVE artists AS (
    SELECT artist_id, count(*) OVER () AS n
    FROM (SELECT DISTINCT artist_id FROM plays WHERE artist_id IS NOT NULL)
), moves AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY source) AS share
    FROM (
        SELECT lag(artist_id) OVER in_order AS source, artist_id AS target
        FROM plays
        WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at, song_id)
        QUALIFY source <> target
            AND epoch_us(played_at) - epoch_us(lag(played_at) OVER in_order) <= 1800 * 1000000
    )
), scores AS (
    SELECT 0 AS step, artist_id, n, 1 / n AS score FROM artists
    UNION ALL
    SELECT step + 1, artist_id, n, 0.15 / n + 0.85 * (
        coalesce(received, 0)
        + sum(if(artist_id IN (SELECT source FROM moves), 0, score)) OVER () / n
    )
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * share) AS received
        FROM scores JOIN moves ON source = artist_id
        GROUP BY target
    ) ON target = artist_id
    WHERE step < 20
)
SELECT artist_id, (SELECT count(*) FROM moves WHERE target = artist_id) AS moves_in, score
FROM scores
WHERE step = 20
