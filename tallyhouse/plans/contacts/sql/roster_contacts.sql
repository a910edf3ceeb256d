-- Every data line of every contact list, with the five contact fields.
WITH lines AS (
    SELECT *,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM (
        SELECT roster_id, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line
        FROM (
            SELECT roster_id,
                regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS texts
            FROM roster_files
        )
    )
)
SELECT roster_id, l.line_no,
    l.fields[list_position(h.fields, 'first_name')] AS first_name,
    l.fields[list_position(h.fields, 'last_name')] AS last_name,
    l.fields[list_position(h.fields, 'email')] AS email,
    l.fields[list_position(h.fields, 'phone1')] AS phone1,
    l.fields[list_position(h.fields, 'zip')] AS zip
FROM lines l JOIN lines h USING (roster_id)
WHERE h.line_no = 1 AND l.line_no > 1 AND l.line <> ''
