-- uses: entries
SELECT owner_id, date_text, date FROM entries
