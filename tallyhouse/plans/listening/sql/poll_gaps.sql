-- uses: page_items
SELECT page_id, listener_id, max(latest) OVER earlier AS gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT page_id, listener_id, fetched_at, count(*) AS items,
        min(played_at) FILTER (song_id IS NOT NULL) AS gap_end,
        max(played_at) FILTER (song_id IS NOT NULL) AS latest
    FROM page_items
    GROUP BY ALL
)
WINDOW earlier AS (
    PARTITION BY listener_id ORDER BY fetched_at, page_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY items >= 50 AND gap_end > gap_start
