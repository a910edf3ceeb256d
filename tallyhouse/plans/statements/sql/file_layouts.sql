-- Every downloaded file with its layout and header.
-- uses: file_lines
SELECT f.*, coalesce(h.line, '') AS header, coalesce(h.fields, []) AS names,
    CASE
        WHEN header_line IS NULL THEN 'ignored'
        WHEN header_line = 7 THEN 'preamble'
        WHEN list_contains(h.fields, 'Details') THEN 'checking'
        ELSE 'card'
    END AS layout
FROM (
    SELECT * EXCLUDE (file_text),
        CASE
            WHEN contains(file_name, 'bank') OR contains(file_name, 'Bank') THEN 1
            WHEN contains(file_name, 'stmt') THEN 7
        END AS header_line
    FROM statement_files
) f
LEFT JOIN file_lines h ON h.file_id = f.file_id AND h.line_no = f.header_line
