-- The category that each rule list gives to each case among the statements' valid entries.
-- uses: file_entries
SELECT c.*, r.rule_set, first(r.category ORDER BY r.priority, r.rule_id) AS category
FROM (
    SELECT description, sign(amount) AS sign, bank_category FROM file_entries WHERE valid
    UNION
    SELECT description, sign(amount), NULL FROM file_entries WHERE valid
) c
JOIN category_rules r
    ON (r.like_pattern IS NULL OR lower(c.description) LIKE lower(r.like_pattern))
    AND (r.amount_sign IS NULL OR r.amount_sign = c.sign)
    AND (r.bank_category IS NULL OR r.bank_category = c.bank_category)
WHERE coalesce(len(list_filter(
    r.exclude_patterns, lambda p: lower(c.description) LIKE lower(p)
)), 0) = 0
GROUP BY ALL
