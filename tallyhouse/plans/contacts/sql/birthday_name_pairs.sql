-- uses: join_by_position
SELECT *,
    first_name IS NOT NULL AND position < max(position) OVER (PARTITION BY board_id, first_name)
        AS superseded
FROM join_by_position
