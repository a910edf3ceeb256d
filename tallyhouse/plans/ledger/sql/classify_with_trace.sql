-- uses: entries, holding_rules
SELECT e.owner_id, e.description, e.bank_category, e.amount, h.rule_id,
    coalesce(h.category, 'UNCLASSIFIED') AS category, coalesce(h.rules, 0)::INT AS rules_holding
FROM entries e
LEFT JOIN (
    SELECT description, sign, bank_category, count(*) AS rules,
        min(rule_id) FILTER (wins) AS rule_id, min(category) FILTER (wins) AS category
    FROM holding_rules
    WHERE rule_set = 'stateless'
    GROUP BY ALL
) h
    ON h.description IS NOT DISTINCT FROM e.description
    AND h.sign IS NOT DISTINCT FROM sign(e.amount)
    AND h.bank_category IS NOT DISTINCT FROM e.bank_category
