-- uses: page_items
SELECT page_id, item_no, played_at, floor(epoch(local_time))::BIGINT AS local_seconds,
    floor(epoch(played_at))::BIGINT AS utc_seconds
FROM page_items
