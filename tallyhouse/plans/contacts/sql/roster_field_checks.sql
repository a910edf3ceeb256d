-- uses: roster_contacts
SELECT roster_id, count(line_no) AS contacts, count(first_name) AS first_names,
    count(last_name) AS last_names, count(email) AS emails, count(phone1) AS phones,
    count(zip) AS zips,
    contacts > 0 AND first_names + last_names + emails + phones + zips = 5 * contacts AS passed
FROM roster_files LEFT JOIN roster_contacts USING (roster_id)
GROUP BY roster_id
