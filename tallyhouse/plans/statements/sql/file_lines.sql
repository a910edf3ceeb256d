-- Every line of every downloaded file, split into unquoted fields.
SELECT *,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
    ) AS fields
FROM (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM (
        SELECT file_id, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
            AS lines
        FROM statement_files
    )
)
