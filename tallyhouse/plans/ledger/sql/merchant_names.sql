-- The merchant of each description.
SELECT DISTINCT description, trim(lower(regexp_extract(description, '^[^0-9#]*')), ' ') AS merchant
FROM staged_transactions
