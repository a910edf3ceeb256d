-- uses: plays
SELECT listener_id, isodow(local_time)::INT AS weekday, hour(local_time)::INT AS hour,
    count(*) AS plays, sum(coalesce(track.duration_ms, 0))::BIGINT AS listened_ms,
    count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS play_share
FROM plays
GROUP BY 1, 2, 3
