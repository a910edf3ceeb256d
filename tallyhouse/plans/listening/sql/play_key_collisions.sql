-- uses: page_items
SELECT listener_id, unique_identifier, count(DISTINCT played_at)::INT AS instants,
    min(played_at) AS first_played_at, max(played_at) AS last_played_at,
    epoch_us(max(played_at)) - epoch_us(min(played_at)) >= 1000000 AS clock_change
FROM page_items
WHERE unique_identifier IS NOT NULL
GROUP BY ALL
HAVING instants > 1
