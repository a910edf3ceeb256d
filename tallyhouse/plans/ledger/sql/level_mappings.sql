-- The mapping of each category that counts.
SELECT * EXCLUDE (mapping_id)
FROM category_levels
QUALIFY row_number() OVER (PARTITION BY category ORDER BY mapping_id) = 1
