-- uses: transactions
SELECT owner_id, date, description, amount,
    lag(date) OVER alike AS previous_date, lag(description) OVER alike AS previous_description
FROM transactions
WHERE amount < 0
WINDOW alike AS (
    PARTITION BY owner_id, amount, trim(lower(description), ' ') ORDER BY date, description
)
QUALIFY date - previous_date <= 3
