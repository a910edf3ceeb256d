-- Each transaction with its warehouse category and its report category.
-- uses: transactions, case_categories
SELECT t.*,
    coalesce(c.warehouse, 'UNCLASSIFIED') AS category,
    coalesce(c.report, 'UNCLASSIFIED') AS report_category
FROM transactions t
LEFT JOIN (FROM case_categories WHERE bank_category IS NULL) c
    ON c.description = t.description AND c.sign = sign(t.amount)
