-- uses: transactions, merchant_names
SELECT owner_id, merchant, count(*)::INT AS charge_days,
    (count(*) FILTER (gap BETWEEN 25 AND 35))::INT AS monthly_gaps,
    min(date) AS first_date, max(date) AS last_date,
    arg_max(spend, date)::DECIMAL(28, 2) AS last_spend, sum(spend)::DECIMAL(28, 2) AS total_spend
FROM (
    SELECT owner_id, merchant, date, sum(-amount) AS spend,
        date - lag(date) OVER (PARTITION BY owner_id, merchant ORDER BY date) AS gap
    FROM transactions JOIN merchant_names USING (description)
    WHERE amount < 0
    GROUP BY owner_id, merchant, date
)
GROUP BY ALL
HAVING charge_days >= 4 AND 4 * monthly_gaps >= 3 * (charge_days - 1)
