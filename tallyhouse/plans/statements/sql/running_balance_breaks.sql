-- uses: file_entries
SELECT file_id, line_no, balance,
    (lag(balance) OVER oldest_first + coalesce(amount, 0))::DECIMAL(28, 2) AS expected_balance,
    (balance - expected_balance)::DECIMAL(28, 2) AS difference
FROM file_entries
WHERE balance IS NOT NULL
WINDOW oldest_first AS (PARTITION BY file_id ORDER BY if(layout = 'checking', -line_no, line_no))
QUALIFY difference <> 0
