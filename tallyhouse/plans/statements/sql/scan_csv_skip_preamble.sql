-- uses: file_entries
SELECT file_id, line_no, date, description, amount, balance
FROM file_entries
WHERE layout = 'preamble'
