-- uses: page_items
WITH changes AS (
    SELECT album_id, page_order, fetched_at, track.album.name AS name,
        track.album.release_date AS release_date, track.album.total_tracks AS total_tracks
    FROM page_items
    WHERE album_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY album_id ORDER BY page_order)
    QUALIFY row_number() OVER in_order = 1
        OR name IS DISTINCT FROM lag(name) OVER in_order
        OR release_date IS DISTINCT FROM lag(release_date) OVER in_order
        OR total_tracks IS DISTINCT FROM lag(total_tracks) OVER in_order
)
SELECT album_id, (row_number() OVER versions)::INT AS version, name, release_date, total_tracks,
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY album_id ORDER BY page_order)
