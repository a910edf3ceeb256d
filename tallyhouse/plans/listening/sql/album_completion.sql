-- uses: plays, first_albums
SELECT listener_id, album_id, name AS album_name, total_tracks, count(*) AS plays,
    count(DISTINCT song_id) AS songs_heard,
    CASE WHEN total_tracks > 0 THEN songs_heard / total_tracks END AS completion
FROM plays JOIN first_albums USING (album_id)
GROUP BY 1, 2, 3, 4
