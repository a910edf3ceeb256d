SELECT owner_id, description,
    contains(lower(description), 'petrol') AS contains_text,
    ends_with(lower(description), 'dues') AS ends_with_text,
    NOT contains(lower(description), 'falls') AS lacks_text
FROM staged_transactions
