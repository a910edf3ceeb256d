-- uses: plays
SELECT listener_id, month_start, count(DISTINCT artist_id) AS artists,
    count(DISTINCT artist_id) FILTER (is_new) AS new_artists,
    count(*) AS plays, count(*) FILTER (is_new) AS new_artist_plays
FROM (
    SELECT *, date_trunc('month', local_time)::DATE AS month_start,
        month_start <= min(local_time) OVER (PARTITION BY listener_id, artist_id) AS is_new
    FROM plays
    WHERE artist_id IS NOT NULL
)
GROUP BY ALL
