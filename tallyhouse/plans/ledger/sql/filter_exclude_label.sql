-- uses: reported
SELECT owner_id, date, description, amount, category FROM reported
