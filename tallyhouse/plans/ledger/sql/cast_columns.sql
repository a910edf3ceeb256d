-- uses: transactions
SELECT owner_id, date::VARCHAR AS date, description, amount::DOUBLE AS amount,
    strftime(dwh_insert_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS dwh_insert_date
FROM transactions
