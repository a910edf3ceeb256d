-- uses: levelled
SELECT *, spend::DOUBLE / (sum(spend) OVER (PARTITION BY owner_id, year, month)) AS spend_share
FROM (
    SELECT owner_id, year(date)::INT AS year, month(date)::INT AS month, needs_vs_wants,
        sum(-amount)::DECIMAL(28, 2) AS spend
    FROM levelled
    WHERE amount < 0
    GROUP BY ALL
)
