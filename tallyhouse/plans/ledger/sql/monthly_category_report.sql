-- uses: reported
SELECT owner_id, year, month, category, sum(amount)::DECIMAL(28, 2) AS amount_sum
FROM reported
GROUP BY ALL
ORDER BY year, month
