-- uses: distinct_rows
SELECT *, year(date)::INT AS year, month(date)::INT AS month FROM distinct_rows
