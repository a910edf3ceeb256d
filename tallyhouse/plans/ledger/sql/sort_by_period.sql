-- uses: sum_by_month_label
SELECT * FROM sum_by_month_label ORDER BY year, month, owner_id, category
