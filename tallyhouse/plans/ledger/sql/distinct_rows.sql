-- uses: transactions
SELECT owner_id, date, description, amount FROM transactions
