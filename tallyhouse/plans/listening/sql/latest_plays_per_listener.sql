-- uses: plays
SELECT listener_id,
    (row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC, song_id))::INT AS recency,
    song_id, track.name AS song_name, played_at
FROM plays
QUALIFY recency <= 50
