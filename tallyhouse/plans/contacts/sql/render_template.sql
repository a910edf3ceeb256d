-- uses: join_by_position
SELECT board_id, position, 'Happy Birthday ' || first_name || '!' AS message FROM join_by_position
