-- uses: file_entries
SELECT file_id, line_no, description, amount, date, balance
FROM file_entries
WHERE layout <> 'card'
UNION ALL BY NAME
SELECT file_id, line_no, description, amount, date, bank_category
FROM file_entries
WHERE layout = 'card'
