-- uses: file_entries
WITH covered AS (
    SELECT DISTINCT owner_id, account_id,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM file_entries
    WHERE valid
    GROUP BY owner_id, account_id, file_id
)
SELECT owner_id, account_id, day + 1 AS gap_start,
    lead(day) OVER (PARTITION BY owner_id, account_id ORDER BY day) - 1 AS gap_end,
    (gap_end - day)::INT AS days
FROM covered
QUALIFY days >= 14
