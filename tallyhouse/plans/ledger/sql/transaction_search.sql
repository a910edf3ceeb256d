-- uses: labelled
SELECT owner_id, date, description, amount, category
FROM (SELECT *, lower(description) AS text FROM labelled)
WHERE (contains(text, 'petrol') OR contains(text, 'crêpe') OR ends_with(text, '.example'))
    AND NOT contains(text, 'falls')
