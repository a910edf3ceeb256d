-- uses: track_credits
SELECT * EXCLUDE (page_order) FROM track_credits
