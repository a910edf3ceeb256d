-- uses: file_layouts
SELECT layout, header, count(*) AS files,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed,
    list_has_all(names, ['Description', 'Amount', CASE layout
        WHEN 'card' THEN 'Transaction Date' WHEN 'checking' THEN 'Posting Date' ELSE 'Date'
    END]) AS loadable
FROM file_layouts
WHERE layout <> 'ignored'
GROUP BY ALL
