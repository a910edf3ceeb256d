-- uses: transactions, holding_rules, reviews_in_force
SELECT rule_id, category, sum(n)::BIGINT AS reviewed,
    sum(if(verdict = category, n, 0))::BIGINT AS confirmed,
    first(verdict ORDER BY n DESC, verdict) FILTER (verdict <> category) AS usual_correction,
    confirmed / reviewed AS agreement
FROM (
    SELECT rule_id, h.category, r.category AS verdict, count(*) AS n
    FROM transactions t
    JOIN reviews_in_force r USING (owner_id, description)
    JOIN holding_rules h ON h.description = t.description AND h.sign = sign(amount)
    WHERE rule_set = 'warehouse' AND wins AND bank_category IS NULL AND r.category IS NOT NULL
    GROUP BY ALL
)
GROUP BY rule_id, category
