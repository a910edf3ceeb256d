-- uses: dedup_keep_last
SELECT board_id, member_id, first_name, target, 'Happy Birthday ' || first_name || '!' AS message
FROM dedup_keep_last
JOIN birthday_boards USING (board_id)
SEMI JOIN greeting_choices USING (member_id, first_name)
