-- uses: levelled
SELECT owner_id, year(date)::INT AS year, depth,
    if(depth >= 1, needs_vs_wants, 'ALL') AS needs_vs_wants,
    if(depth >= 2, general_categories, 'ALL') AS general_categories,
    if(depth >= 3, category, 'ALL') AS category,
    count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount_sum
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM levelled)
GROUP BY ALL
