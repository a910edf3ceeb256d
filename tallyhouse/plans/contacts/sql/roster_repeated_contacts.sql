-- uses: roster_contacts
SELECT trim(lower(email), ' ') AS email, count(*) AS lines, count(DISTINCT roster_id) AS rosters,
    min(roster_id) AS first_roster_id, first(line_no ORDER BY roster_id, line_no) AS first_line_no
FROM roster_contacts
WHERE trim(email, ' ') <> ''
GROUP BY 1
HAVING count(*) > 1
