-- uses: track_credits
WITH RECURSIVE links AS (
    SELECT DISTINCT a.artist_id, b.artist_id AS other
    FROM track_credits a JOIN track_credits b USING (page_id, item_no)
    WHERE a.artist_id IS NOT NULL AND b.artist_id IS NOT NULL
), reach AS (
    SELECT artist_id, other FROM links
    UNION
    SELECT reach.artist_id, links.other FROM reach JOIN links ON links.artist_id = reach.other
)
SELECT *
FROM (SELECT artist_id, count(*) - 1 AS collaborators FROM links GROUP BY ALL)
JOIN (SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL)
    USING (artist_id)
