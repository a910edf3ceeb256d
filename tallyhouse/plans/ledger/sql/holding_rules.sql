-- The rules that hold for each case that occurs, with and without its bank category.
-- uses: entries
SELECT c.*, r.rule_set, r.rule_id, r.category,
    row_number() OVER (
        PARTITION BY c.description, c.sign, c.bank_category, r.rule_set
        ORDER BY r.priority, r.rule_id
    ) = 1 AS wins
FROM (
    SELECT description, sign(amount) AS sign, bank_category FROM entries
    UNION
    SELECT description, sign(amount), NULL FROM entries
) c
JOIN category_rules r
    ON (r.like_pattern IS NULL OR lower(c.description) LIKE lower(r.like_pattern))
    AND (r.amount_sign IS NULL OR r.amount_sign = c.sign)
    AND (r.bank_category IS NULL OR r.bank_category = c.bank_category)
WHERE coalesce(len(list_filter(
    r.exclude_patterns,
    lambda p: p IS NOT NULL AND coalesce(lower(c.description) LIKE lower(p), true)
)), 0) = 0
