-- Each album as it first occurs in the raw answers.
-- uses: answer_items
SELECT page_id, album_id, track.album AS album
FROM answer_items
WHERE album_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY page_order) = 1
