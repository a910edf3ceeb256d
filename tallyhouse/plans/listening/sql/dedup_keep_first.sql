-- uses: first_albums
SELECT * FROM first_albums
