-- uses: page_items
SELECT page_id, item_no, played_at, local_time AS date_time_played FROM page_items
