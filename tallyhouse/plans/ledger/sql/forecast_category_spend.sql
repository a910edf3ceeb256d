-- uses: labelled
WITH months AS (
    SELECT owner_id, category, month,
        sum(if(year(date) = 2022 AND month(date) = month, -amount, 0)) AS spend
    FROM (SELECT *, unnest([6, 7, 8, 9, 10, 11]) AS month FROM labelled)
    WHERE amount < 0 AND date < DATE '2022-12-01'
    GROUP BY ALL
)
SELECT owner_id, category, arg_max(spend, month)::DECIMAL(28, 2) AS november_spend,
    median(spend::DOUBLE) AS forecast
FROM months
GROUP BY ALL
