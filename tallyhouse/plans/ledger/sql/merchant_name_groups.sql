-- uses: transactions, merchant_names
WITH RECURSIVE merchants AS (
    SELECT merchant, count(*) AS n
    FROM transactions JOIN merchant_names USING (description)
    GROUP BY merchant
), halves AS (
    -- One edit leaves the first three or the last three characters of a long name as they were.
    SELECT merchant, unnest([left(merchant, 3), right(merchant, 3)]) AS half
    FROM merchants
    WHERE length(merchant) >= 8
), links AS (
    SELECT DISTINCT a.merchant AS a, b.merchant AS b
    FROM halves a JOIN halves b USING (half)
    WHERE length(a.merchant) - length(b.merchant) IN (0, 1) AND a.merchant <> b.merchant
        AND list_bool_or(list_transform(generate_series(1, length(a.merchant)), lambda i:
            left(a.merchant, i - 1) = left(b.merchant, i - 1)
            AND substr(a.merchant, i + 1) = right(b.merchant, length(a.merchant) - i)
        ))
), reach AS (
    SELECT merchant, merchant AS other FROM merchants
    UNION
    SELECT merchant, b FROM reach JOIN (FROM links UNION SELECT b, a FROM links) ON a = other
)
SELECT m.merchant, m.n AS transactions,
    first(o.merchant ORDER BY o.n DESC, o.merchant) AS group_name, count(*) AS group_size
FROM merchants m JOIN reach r USING (merchant) JOIN merchants o ON o.merchant = r.other
GROUP BY ALL
