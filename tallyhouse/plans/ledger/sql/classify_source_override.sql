-- uses: levelled, holding_rules
SELECT owner_id, date, t.description, t.bank_category, amount, category,
    coalesce(h.without, 'UNCLASSIFIED') AS without_bank_rules
FROM levelled t
LEFT JOIN (
    SELECT description, sign, h.bank_category,
        first(r.category ORDER BY priority, rule_id) AS without
    FROM holding_rules h JOIN category_rules r USING (rule_id, rule_set)
    WHERE rule_set = 'stateless' AND r.bank_category IS NULL
    GROUP BY ALL
) h ON h.description = t.description AND h.sign = sign(amount) AND h.bank_category = t.bank_category
