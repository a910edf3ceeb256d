-- Each track artist as it first occurs.
-- uses: track_credits
SELECT artist_id, name, url
FROM track_credits
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY page_order, artist_no) = 1
