-- uses: birthday_name_pairs
SELECT board_id, first_name, position, target
FROM birthday_name_pairs
WHERE first_name IS NOT NULL AND NOT superseded
