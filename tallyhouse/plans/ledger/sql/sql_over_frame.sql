-- uses: transactions
SELECT owner_id, year(date)::INT AS year, count(*) AS charges, -min(amount) AS largest_spend
FROM transactions
WHERE amount < 0
GROUP BY ALL
