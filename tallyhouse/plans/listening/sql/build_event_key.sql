-- uses: page_items
SELECT page_id, item_no, song_id, played_at, unique_identifier FROM page_items
