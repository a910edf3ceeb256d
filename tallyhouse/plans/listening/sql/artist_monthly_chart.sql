-- uses: plays, first_artists
WITH standings AS (
    SELECT month_start, artist_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
        (row_number() OVER (PARTITION BY month_start ORDER BY count(*) DESC, artist_id))::INT
            AS rank
    FROM (SELECT *, date_trunc('month', local_time)::DATE AS month_start FROM plays)
    WHERE artist_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT s.month_start, s.rank, s.artist_id, a.name AS artist_name, s.plays, s.listeners,
    b.rank AS previous_rank
FROM standings s
LEFT JOIN standings b
    ON b.artist_id = s.artist_id AND b.month_start = s.month_start - INTERVAL 1 MONTH
LEFT JOIN first_artists a ON a.artist_id = s.artist_id
WHERE s.rank <= 20
