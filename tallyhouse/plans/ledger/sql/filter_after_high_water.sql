SELECT * FROM staged_transactions WHERE dwh_insert_date > TIMESTAMPTZ '2022-01-01 00:00:00+00'
