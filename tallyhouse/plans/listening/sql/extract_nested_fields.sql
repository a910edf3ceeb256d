-- uses: answer_items
SELECT page_id, item_no, song_id, track.name AS song_name, track.duration_ms AS duration_ms,
    track.popularity AS popularity, track.external_urls.web AS url, album_id,
    track.album.name AS album_name, track.album.release_date AS release_date,
    track.album.total_tracks AS total_tracks, track.album.external_urls.web AS album_url
FROM answer_items
