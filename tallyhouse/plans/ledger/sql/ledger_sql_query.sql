-- uses: labelled
SELECT strftime(date, '%Y-%m') AS period, category,
    CASE sign(amount) WHEN 1 THEN 'in' WHEN -1 THEN 'out' ELSE 'zero' END AS direction,
    count(*) AS transactions,
    sum(amount)::DECIMAL(28, 2) AS amount_sum,
    sum(amount)::DOUBLE / count(*) AS amount_mean
FROM labelled
GROUP BY ALL
