-- uses: entries, transactions
SELECT e.dwh_insert_date,
    count(*) AS received,
    count(*) - count(t.id) AS invalid,
    count(t.id) - count(DISTINCT t.id) AS repeated,
    count(DISTINCT t.id) FILTER (t.dwh_insert_date < e.dwh_insert_date) AS known,
    count(DISTINCT t.id) FILTER (t.dwh_insert_date = e.dwh_insert_date) AS inserted
FROM entries e
LEFT JOIN (SELECT *, row_number() OVER () AS id FROM transactions) t
    USING (owner_id, date, description, amount)
GROUP BY ALL
