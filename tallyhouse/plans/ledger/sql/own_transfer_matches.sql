-- uses: entries
WITH legs AS (
    FROM (SELECT DISTINCT owner_id, account_id, date, description, amount FROM entries)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT o.*, i.account_id AS to_account_id, i.date AS to_date, i.description AS to_description,
    count(*) OVER (PARTITION BY o) AS candidates
FROM legs o
JOIN legs i
    ON i.owner_id = o.owner_id AND i.amount = -o.amount AND i.account_id <> o.account_id
    AND abs(i.date - o.date) <= 3
WHERE o.amount < 0
QUALIFY row_number() OVER (
    PARTITION BY o ORDER BY abs(i.date - o.date), i.date, i.account_id, i.description
) = 1
