-- The transactions that the monthly report counts, with the report's categories.
-- uses: labelled
SELECT owner_id, date, description, amount, dwh_insert_date, report_category AS category,
    year(date)::INT AS year, month(date)::INT AS month
FROM labelled
WHERE report_category <> 'TRANSFER_TO_EXTERNAL_ACCOUNT'
