-- Each track artist as it first occurs in the raw answers.
-- uses: answer_items
SELECT page_id, artist.id AS artist_id, artist.name AS artist_name
FROM (
    SELECT page_id, page_order, generate_subscripts(track.artists, 1) AS place,
        unnest(track.artists) AS artist
    FROM answer_items
)
WHERE artist.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist.id ORDER BY page_order, place) = 1
