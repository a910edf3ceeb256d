-- uses: file_entries
SELECT file_id, line_no, layout, date, description, amount FROM file_entries
