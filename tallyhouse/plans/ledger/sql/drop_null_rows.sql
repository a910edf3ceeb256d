-- uses: entries
FROM (SELECT owner_id, date, description, bank_category, amount FROM entries)
WHERE COLUMNS(*) IS NOT NULL
