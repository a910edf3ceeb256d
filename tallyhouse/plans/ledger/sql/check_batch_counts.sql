-- uses: entries
SELECT dwh_insert_date, count(*) AS entries, count(date) AS dates,
    count(description) AS descriptions, count(amount) AS amounts,
    least(dates, descriptions, amounts) = count(*) AS passed
FROM entries
GROUP BY dwh_insert_date
