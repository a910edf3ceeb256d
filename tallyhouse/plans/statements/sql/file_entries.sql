-- Every data line of every statement, with typed fields.
-- uses: file_lines, file_layouts
WITH texts AS (
    SELECT file_id, owner_id, account_id, landed_at, layout, line_no, line,
        fields[list_position(names, CASE layout
            WHEN 'card' THEN 'Transaction Date' WHEN 'checking' THEN 'Posting Date' ELSE 'Date'
        END)] AS date,
        fields[list_position(names, 'Post Date')] AS post_date,
        fields[list_position(names, 'Description')] AS description,
        if(layout = 'card', fields[list_position(names, 'Category')], 'None') AS bank_category,
        replace(fields[list_position(names, 'Amount')], ',', '') AS amount,
        replace(CASE layout
            WHEN 'checking' THEN fields[list_position(names, 'Balance')]
            WHEN 'preamble' THEN fields[list_position(names, 'Running Bal.')]
        END, ',', '') AS balance,
        fields[list_position(names, 'Type')] AS entry_type,
        fields[list_position(names, 'Details')] AS details,
        fields[list_position(names, 'Check or Slip #')] AS check_number,
        fields[list_position(names, 'Memo')] AS memo
    FROM file_lines JOIN file_layouts USING (file_id)
    WHERE line_no > header_line AND line <> ''
), typed AS (
    SELECT * EXCLUDE (date, post_date, amount, balance),
        try_strptime(regexp_extract(
            replace(COLUMNS(['date', 'post_date']), '/0000', '/'),
            '^ *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}) *$', 1
        ), '%m/%d/%Y')::DATE AS '\0',
        TRY_CAST(regexp_extract(
            COLUMNS(['amount', 'balance']), '^ *([+-]?[0-9]{1,15}(\.[0-9]+)?) *$', 1
        ) AS DECIMAL(18, 2)) AS '\0'
    FROM texts
)
SELECT *, date IS NOT NULL AND description IS NOT NULL AND amount IS NOT NULL AS valid FROM typed
