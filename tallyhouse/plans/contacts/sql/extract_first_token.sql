SELECT *, regexp_extract(card, '^[^\n ]*') AS first_name
FROM (SELECT board_id, unnest(cards) AS card FROM birthday_boards)
