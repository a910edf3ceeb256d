-- uses: file_layouts, file_entries
SELECT file_id, f.owner_id, file_name, f.layout,
    count(line_no) AS data_lines, count(*) FILTER (valid) AS valid_entries,
    min(date) FILTER (valid) AS first_date, max(date) FILTER (valid) AS last_date
FROM file_layouts f LEFT JOIN file_entries USING (file_id)
GROUP BY ALL
