-- uses: transactions, merchant_names
SELECT merchant, count(*) AS transactions
FROM transactions JOIN merchant_names USING (description)
GROUP BY merchant
HAVING 200 * count(*) >= (SELECT count(*) FROM transactions)
