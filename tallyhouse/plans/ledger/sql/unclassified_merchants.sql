-- uses: labelled, merchant_names
SELECT (row_number() OVER (ORDER BY count(*) DESC, merchant))::INT AS rank, merchant,
    count(*) AS transactions, count(DISTINCT owner_id) AS owners,
    sum(amount)::DECIMAL(28, 2) AS amount_sum, min(description) AS example
FROM labelled JOIN merchant_names USING (description)
WHERE category = 'UNCLASSIFIED'
GROUP BY merchant
QUALIFY rank <= 100
