-- uses: plays
SELECT listener_id,
    (row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, song_id))::INT AS rank,
    song_id, last(track.name ORDER BY played_at) AS song_name, count(*) AS plays,
    sum(coalesce(track.duration_ms, 0))::BIGINT AS listened_ms, max(played_at) AS last_played_at
FROM plays
GROUP BY listener_id, song_id
QUALIFY rank <= 10
