-- uses: entries
SELECT owner_id, amount_text, amount FROM entries
