-- uses: plays
WITH paused AS (
    SELECT *, epoch_us(played_at) - epoch_us(lag(played_at) OVER in_order) AS pause
    FROM plays
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at, song_id)
), numbered AS (
    SELECT *, (sum(if(pause <= 1800 * 1000000, 0, 1)) OVER in_order)::INT AS session_no
    FROM paused
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at, song_id)
)
SELECT listener_id, session_no, min(played_at) AS started_at, max(played_at) AS ended_at,
    first(song_id ORDER BY played_at, song_id) AS first_song_id, count(*) AS plays,
    count(DISTINCT song_id) AS songs, sum(coalesce(track.duration_ms, 0))::BIGINT AS listened_ms
FROM numbered
GROUP BY ALL
