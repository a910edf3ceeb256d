-- uses: transactions, merchant_names
WITH deals AS (FROM transactions JOIN merchant_names USING (description))
SELECT r.owner_id, r.date, r.description, r.amount, p.date AS purchase_date,
    p.description AS purchase_description, (r.date - p.date)::INT AS days_after
FROM deals r
JOIN deals p
    ON p.owner_id = r.owner_id AND p.merchant = r.merchant AND p.amount = -r.amount
    AND r.date - p.date BETWEEN 0 AND 60
WHERE r.amount > 0
QUALIFY row_number() OVER (PARTITION BY r ORDER BY p.date DESC, p.description) = 1
