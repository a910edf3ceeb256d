-- Every staged row with its typed date and amount.
SELECT
    *,
    CASE WHEN regexp_full_match(date_text, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *')
            AND NOT contains(date_text, '/0000')
        THEN try_strptime(trim(date_text, ' '), '%m/%d/%Y')::DATE
    END AS date,
    CASE WHEN regexp_full_match(replace(amount_text, ',', ''), ' *[+-]?[0-9]{1,15}(\.[0-9]+)? *')
        THEN TRY_CAST(replace(amount_text, ',', '') AS DECIMAL(18, 2))
    END AS amount
FROM staged_transactions
