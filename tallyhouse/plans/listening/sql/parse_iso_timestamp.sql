-- uses: page_items
SELECT page_id, item_no, played_at FROM page_items
