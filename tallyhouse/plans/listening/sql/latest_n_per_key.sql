-- uses: plays
SELECT song_id, listener_id, played_at,
    (row_number() OVER (PARTITION BY song_id ORDER BY played_at DESC, listener_id))::INT AS recency
FROM plays
QUALIFY recency <= 50
