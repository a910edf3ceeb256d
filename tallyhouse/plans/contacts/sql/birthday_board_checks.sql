SELECT board_id, coalesce(len(cards), 0)::INT AS card_count,
    coalesce(len(targets), 0)::INT AS target_count,
    greatest(card_count - target_count, 0) AS surplus_cards,
    target_count = 0 AS is_empty, card_count >= target_count AS passed
FROM birthday_boards
