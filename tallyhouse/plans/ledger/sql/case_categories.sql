-- The category that each rule list gives to each case.
-- uses: holding_rules
SELECT description, sign, bank_category,
    min(category) FILTER (rule_set = 'warehouse') AS warehouse,
    min(category) FILTER (rule_set = 'report') AS report,
    min(category) FILTER (rule_set = 'stateless') AS stateless
FROM holding_rules
WHERE wins
GROUP BY ALL
