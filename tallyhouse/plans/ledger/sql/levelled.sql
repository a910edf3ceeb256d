-- Each transaction per bank category, with its category in every list and the coarser labels.
-- uses: entries, case_categories, level_mappings
SELECT t.*,
    coalesce(c.warehouse, 'UNCLASSIFIED') AS warehouse_category,
    coalesce(c.report, 'UNCLASSIFIED') AS report_category,
    coalesce(c.stateless, 'UNCLASSIFIED') AS category,
    coalesce(m.general_categories, c.stateless, 'UNCLASSIFIED') AS general_categories,
    coalesce(m.needs_vs_wants, c.stateless, 'UNCLASSIFIED') AS needs_vs_wants
FROM (
    FROM (SELECT DISTINCT owner_id, date, description, bank_category, amount FROM entries)
    WHERE COLUMNS(*) IS NOT NULL
) t
LEFT JOIN case_categories c
    ON c.description = t.description AND c.sign = sign(t.amount)
    AND c.bank_category = t.bank_category
LEFT JOIN level_mappings m ON m.category = coalesce(c.stateless, 'UNCLASSIFIED')
