SELECT board_id, position, regexp_extract(cards[position], '^[^\n ]*') AS first_name,
    targets[position] AS target
FROM (
    SELECT *, generate_subscripts(targets, 1)::INT AS position
    FROM birthday_boards
    WHERE len(cards) >= len(targets)
)
