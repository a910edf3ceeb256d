-- uses: reported
WITH totals AS (
    SELECT owner_id, category, make_date(year, month, 1) AS month_start, sum(amount) AS total
    FROM reported
    GROUP BY ALL
), earlier AS (
    SELECT t.*, e.total AS other, datediff('month', e.month_start, t.month_start) AS back
    FROM totals t JOIN totals e USING (owner_id, category)
)
SELECT owner_id, category, month_start, total::DECIMAL(28, 2) AS amount_sum,
    sum(if(back = 1, other, 0))::DECIMAL(28, 2) AS previous_month,
    sum(if(back = 12, other, 0))::DECIMAL(28, 2) AS previous_year,
    sum(if(back BETWEEN 0 AND 2, other, 0))::DECIMAL(28, 2) AS three_month_sum,
    (amount_sum - previous_month)::DECIMAL(28, 2) AS change
FROM earlier
GROUP BY owner_id, category, month_start, total
