-- uses: plays
SELECT song_id, count(*) AS followed, count(*) FILTER (heard < 500 * duration_ms) AS skipped,
    skipped / followed AS skip_rate
FROM (
    SELECT song_id, track.duration_ms::BIGINT AS duration_ms,
        epoch_us(lead(played_at) OVER (PARTITION BY listener_id ORDER BY played_at, song_id))
            - epoch_us(played_at) AS heard
    FROM plays
)
WHERE heard <= 1800 * 1000000 AND duration_ms IS NOT NULL
GROUP BY song_id
