-- uses: levelled
SELECT warehouse_category, report_category, category AS stateless_category,
    count(*) AS row_count, count(DISTINCT owner_id) AS owners,
    sum(amount)::DECIMAL(28, 2) AS amount_sum
FROM levelled
GROUP BY ALL
