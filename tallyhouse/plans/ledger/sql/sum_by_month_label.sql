-- uses: labelled
SELECT owner_id, year(date)::INT AS year, month(date)::INT AS month, category,
    sum(amount)::DECIMAL(28, 2) AS amount_sum
FROM labelled
GROUP BY ALL
