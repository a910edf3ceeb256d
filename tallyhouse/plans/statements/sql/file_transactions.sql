-- Each transaction of the statements, with its warehouse category and when it first landed.
-- uses: file_entries, file_categories
SELECT owner_id, date, e.description, coalesce(category, 'UNCLASSIFIED') AS category, amount,
    min(landed_at) AS landed_at
FROM file_entries e
LEFT JOIN (FROM file_categories WHERE rule_set = 'warehouse' AND bank_category IS NULL) c
    ON c.description = e.description AND c.sign = sign(amount)
WHERE valid
GROUP BY ALL
