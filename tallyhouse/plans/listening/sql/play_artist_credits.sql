-- uses: plays
SELECT listener_id, unique_identifier, position, artist.id AS credited_artist_id,
    artist.name AS artist_name, coalesce(artist.id = artist_id, false) AS is_album_artist
FROM (
    SELECT *, generate_subscripts(track.artists, 1)::INT AS position,
        unnest(track.artists) AS artist
    FROM plays
)
WHERE artist.id IS NOT NULL
