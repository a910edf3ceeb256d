-- uses: page_items
SELECT page_id, item_no, album_id, artist_id FROM page_items
