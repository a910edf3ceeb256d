-- uses: labelled
SELECT owner_id, date, description, amount, category FROM labelled
