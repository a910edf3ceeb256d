-- uses: transactions, holding_rules
WITH held AS (FROM holding_rules WHERE rule_set = 'warehouse' AND bank_category IS NULL)
SELECT w.rule_id AS winner_rule_id, h.rule_id AS hidden_rule_id,
    w.category AS winner_category, h.category AS hidden_category,
    count(*) AS transactions, min(t.description) AS example
FROM transactions t
JOIN held w ON w.description = t.description AND w.sign = sign(t.amount) AND w.wins
JOIN held h ON h.description = w.description AND h.sign = w.sign AND h.category <> w.category
GROUP BY ALL
