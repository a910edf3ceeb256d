-- The first copy of each play.
-- uses: page_items
SELECT *
FROM page_items
WHERE unique_identifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listener_id, unique_identifier ORDER BY page_order) = 1
