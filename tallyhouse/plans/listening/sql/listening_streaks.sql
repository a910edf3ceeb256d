-- uses: plays
SELECT listener_id, sum(days)::BIGINT AS active_days, max(days) AS streak_days,
    first(start ORDER BY days DESC, start) AS streak_start
FROM (
    SELECT listener_id, count(*) AS days, min(day) AS start
    FROM (
        SELECT *, day - (row_number() OVER (PARTITION BY listener_id ORDER BY day))::INT AS streak
        FROM (SELECT DISTINCT listener_id, local_time::DATE AS day FROM plays)
    )
    GROUP BY listener_id, streak
)
GROUP BY listener_id
