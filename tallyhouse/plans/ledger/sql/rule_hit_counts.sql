-- uses: levelled, holding_rules
SELECT rule_id, rule_set,
    count(wins) AS rows_held,
    count(*) FILTER (wins) AS rows_won,
    sum(if(wins, amount, 0))::DECIMAL(28, 2) AS amount_won,
    CASE WHEN rows_held = 0 THEN 'unused' WHEN rows_won = 0 THEN 'hidden' ELSE 'active' END
        AS status
FROM category_rules
LEFT JOIN (
    SELECT rule_id, wins, amount
    FROM levelled JOIN holding_rules h USING (description, bank_category)
    WHERE h.sign = sign(amount)
) USING (rule_id)
GROUP BY rule_id, rule_set
