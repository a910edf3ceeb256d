-- uses: distinct_rows
SELECT TIMESTAMPTZ '2023-03-01 00:00:00+00' AS dwh_insert_date, * FROM distinct_rows
