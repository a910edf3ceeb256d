-- The latest review of each owner and description.
SELECT *
FROM category_reviews
WHERE description IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY owner_id, description ORDER BY reviewed_at DESC, review_id DESC
) = 1
