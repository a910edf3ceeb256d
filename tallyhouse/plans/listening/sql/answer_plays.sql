-- The first copy of each play in the raw answers.
-- uses: answer_items
SELECT *
FROM answer_items
WHERE unique_identifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listener_id, unique_identifier ORDER BY page_order) = 1
