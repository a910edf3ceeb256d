-- uses: file_entries
SELECT DISTINCT owner_id, account_id, date, description, amount,
    (row_number() OVER (PARTITION BY file_id, date, description, amount))::INT AS occurrence
FROM file_entries
WHERE valid
