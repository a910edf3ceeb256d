-- uses: plays, first_artists
SELECT artist_id, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
    count(DISTINCT album_id) AS albums
FROM plays ANTI JOIN first_artists USING (artist_id)
WHERE artist_id IS NOT NULL
GROUP BY ALL
