-- uses: levelled
SELECT * EXCLUDE (warehouse_category, report_category) FROM levelled
