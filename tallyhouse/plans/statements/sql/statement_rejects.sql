-- uses: file_entries
SELECT file_id, line_no,
    CASE WHEN date IS NULL THEN 'date' WHEN description IS NULL THEN 'description' ELSE 'amount' END
        AS reason,
    line AS line_text
FROM file_entries
WHERE NOT valid
