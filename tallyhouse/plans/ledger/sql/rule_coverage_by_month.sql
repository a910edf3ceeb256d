-- uses: labelled
SELECT rule_set, year(date)::INT AS year, month(date)::INT AS month,
    count(*) AS transactions,
    count(*) FILTER (missed) AS unclassified,
    count(*) FILTER (NOT missed) / count(*) AS row_coverage,
    sum(if(missed, 0, abs(amount)))::DOUBLE / nullif(sum(abs(amount)), 0) AS money_coverage
FROM (
    SELECT 'warehouse' AS rule_set, date, amount, category = 'UNCLASSIFIED' AS missed FROM labelled
    UNION ALL
    SELECT 'report', date, amount, report_category = 'UNCLASSIFIED' FROM labelled
)
GROUP BY ALL
