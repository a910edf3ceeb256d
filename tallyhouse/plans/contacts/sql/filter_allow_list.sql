-- uses: join_by_position
SELECT board_id, position, first_name, target
FROM join_by_position
JOIN birthday_boards USING (board_id)
SEMI JOIN greeting_choices USING (member_id, first_name)
