-- uses: labelled
SELECT owner_id, date, description, amount, category, charges, median_spend
FROM labelled
JOIN (
    SELECT owner_id, category, count(*) AS charges,
        list_sort(list(-amount))[(count(*) + 1) // 2] AS median_spend
    FROM labelled
    WHERE amount < 0
    GROUP BY ALL
) USING (owner_id, category)
WHERE charges >= 10 AND -amount > 10 * median_spend::DECIMAL(28, 2)
