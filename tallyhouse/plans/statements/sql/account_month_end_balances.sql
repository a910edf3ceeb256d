-- uses: file_entries
SELECT owner_id, account_id, date_trunc('month', date)::DATE AS month_start, date, balance, file_id
FROM file_entries
WHERE date IS NOT NULL AND balance IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY owner_id, account_id, month_start
    ORDER BY date DESC, landed_at DESC, file_id DESC, if(layout = 'checking', line_no, -line_no)
) = 1
