-- Every artist of every item's track.
-- uses: page_items
SELECT page_id, item_no, page_order, artist_no, artist.id AS artist_id, artist.name AS name,
    artist.external_urls.web AS url
FROM (
    SELECT page_id, item_no, page_order,
        generate_subscripts(track.artists, 1)::INT AS artist_no, unnest(track.artists) AS artist
    FROM page_items
)
