-- uses: distinct_rows, holding_rules
SELECT t.*, coalesce(h.category, 'UNCLASSIFIED') AS category,
    coalesce(h.without, 'UNCLASSIFIED') AS without_sign_rules
FROM distinct_rows t
LEFT JOIN (
    SELECT description, sign, first(r.category ORDER BY priority, rule_id) AS category,
        first(r.category ORDER BY priority, rule_id) FILTER (amount_sign IS NULL) AS without
    FROM holding_rules h JOIN category_rules r USING (rule_id, rule_set)
    WHERE rule_set = 'stateless' AND h.bank_category IS NULL
    GROUP BY ALL
) h ON h.description = t.description AND h.sign = sign(t.amount)
