-- uses: reported
WITH calendar AS (
    SELECT owner_id, unnest(generate_series(
        date_trunc('month', min(date)), date_trunc('month', max(date)), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM reported
    GROUP BY owner_id
), flows AS (
    SELECT c.owner_id, month_start,
        sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS money_in,
        sum(if(amount < 0, -amount, 0))::DECIMAL(28, 2) AS money_out,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net
    FROM calendar c
    LEFT JOIN reported r ON r.owner_id = c.owner_id AND make_date(year, month, 1) = month_start
    GROUP BY ALL
)
SELECT *,
    (sum(net) OVER (PARTITION BY owner_id ORDER BY month_start))::DECIMAL(28, 2) AS running_net
FROM flows
