-- uses: file_lines, file_layouts, file_entries
WITH stated AS (
    SELECT file_id,
        min(figure) FILTER (line_no = 2) AS opening,
        min(figure) FILTER (line_no = 3) AS stated_credits,
        min(figure) FILTER (line_no = 4) AS stated_debits,
        min(figure) FILTER (line_no = 5) AS closing
    FROM (
        SELECT *, TRY_CAST(regexp_extract(
            replace(fields[3], ',', ''), '^ *([+-]?[0-9]{1,15}(\.[0-9]+)?) *$', 1
        ) AS DECIMAL(18, 2)) AS figure
        FROM file_lines JOIN file_layouts USING (file_id)
        WHERE layout = 'preamble'
    )
    GROUP BY ALL
), summed AS (
    SELECT stated.*,
        sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS line_credits,
        sum(if(amount < 0, amount, 0))::DECIMAL(28, 2) AS line_debits
    FROM stated LEFT JOIN file_entries USING (file_id)
    GROUP BY ALL
)
SELECT *, coalesce(
    line_credits = stated_credits AND line_debits = stated_debits
    AND opening + stated_credits + stated_debits = closing,
    false
) AS balanced
FROM summed
