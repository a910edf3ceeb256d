-- uses: transactions, merchant_names
SELECT owner_id, merchant, date, lag(spend) OVER series AS old_price, spend AS new_price,
    (spend - old_price)::DOUBLE / old_price AS change
FROM (
    SELECT owner_id, merchant, date, sum(-amount)::DECIMAL(28, 2) AS spend
    FROM transactions JOIN merchant_names USING (description)
    WHERE amount < 0
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY owner_id, merchant ORDER BY date)
QUALIFY spend <> old_price
    AND old_price = lag(spend, 2) OVER series AND old_price = lag(spend, 3) OVER series
    AND date - lag(date) OVER series BETWEEN 25 AND 35
    AND lag(date) OVER series - lag(date, 2) OVER series BETWEEN 25 AND 35
    AND lag(date, 2) OVER series - lag(date, 3) OVER series BETWEEN 25 AND 35
