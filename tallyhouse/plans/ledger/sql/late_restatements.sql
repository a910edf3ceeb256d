-- uses: transactions
SELECT owner_id, year(date)::INT AS year, month(date)::INT AS month,
    sum(if(late, 0, amount))::DECIMAL(28, 2) AS closed_sum,
    count(*) FILTER (late) AS late_transactions,
    sum(if(late, amount, 0))::DECIMAL(28, 2) AS late_sum,
    sum(amount)::DECIMAL(28, 2) AS final_sum,
    max(dwh_insert_date) AS last_changed
FROM (
    SELECT *, (dwh_insert_date AT TIME ZONE 'UTC')::DATE - last_day(date) > 45 AS late
    FROM transactions
)
GROUP BY ALL
HAVING late_transactions > 0
