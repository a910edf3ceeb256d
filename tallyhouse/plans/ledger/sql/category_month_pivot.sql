-- uses: reported
SELECT owner_id, year, category,
    (sum(amount) FILTER (month = 1))::DECIMAL(28, 2) AS m01,
    (sum(amount) FILTER (month = 2))::DECIMAL(28, 2) AS m02,
    (sum(amount) FILTER (month = 3))::DECIMAL(28, 2) AS m03,
    (sum(amount) FILTER (month = 4))::DECIMAL(28, 2) AS m04,
    (sum(amount) FILTER (month = 5))::DECIMAL(28, 2) AS m05,
    (sum(amount) FILTER (month = 6))::DECIMAL(28, 2) AS m06,
    (sum(amount) FILTER (month = 7))::DECIMAL(28, 2) AS m07,
    (sum(amount) FILTER (month = 8))::DECIMAL(28, 2) AS m08,
    (sum(amount) FILTER (month = 9))::DECIMAL(28, 2) AS m09,
    (sum(amount) FILTER (month = 10))::DECIMAL(28, 2) AS m10,
    (sum(amount) FILTER (month = 11))::DECIMAL(28, 2) AS m11,
    (sum(amount) FILTER (month = 12))::DECIMAL(28, 2) AS m12,
    sum(amount)::DECIMAL(28, 2) AS year_sum
FROM reported
GROUP BY ALL
