-- uses: labelled, merchant_names
SELECT owner_id, category,
    (row_number() OVER (PARTITION BY owner_id, category ORDER BY sum(amount), merchant))::INT
        AS rank,
    merchant, count(*) AS charges, sum(-amount)::DECIMAL(28, 2) AS spend
FROM labelled JOIN merchant_names USING (description)
WHERE amount < 0
GROUP BY owner_id, category, merchant
QUALIFY rank <= 3
