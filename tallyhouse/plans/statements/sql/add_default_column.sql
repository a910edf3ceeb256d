-- uses: file_entries
SELECT file_id, line_no, date, description, amount,
    CASE WHEN layout = 'card' THEN bank_category ELSE 'None' END AS bank_category
FROM file_entries
