SELECT * RENAME (date_text AS date, amount_text AS amount) FROM staged_transactions
