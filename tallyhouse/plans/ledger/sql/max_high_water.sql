SELECT coalesce(max(dwh_insert_date), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS high_water
FROM staged_transactions
