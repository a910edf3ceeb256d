-- Every item of the raw answers, with its instant, local time and play key.
WITH pages AS (
    SELECT *, json_transform(if(json_valid(json_text), json_text, NULL), '{"items": [{
        "played_at": "VARCHAR",
        "track": {
            "id": "VARCHAR", "name": "VARCHAR", "duration_ms": "INT", "popularity": "INT",
            "external_urls": {"web": "VARCHAR"},
            "artists": [{"id": "VARCHAR", "name": "VARCHAR", "external_urls": {"web": "VARCHAR"}}],
            "album": {
                "id": "VARCHAR", "name": "VARCHAR", "release_date": "VARCHAR",
                "total_tracks": "INT", "external_urls": {"web": "VARCHAR"},
                "artists": [{"id": "VARCHAR"}]
            }
        }
    }]}').items AS items
    FROM play_responses
)
SELECT * EXCLUDE (item), item.track AS track, (fetched_at, page_id, item_no) AS page_order,
    item.track.id AS song_id, item.track.album.id AS album_id,
    item.track.album.artists[1].id AS artist_id,
    CASE WHEN regexp_full_match(
        item.played_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
    ) THEN TRY_CAST(item.played_at AS TIMESTAMPTZ) END AS played_at,
    played_at AT TIME ZONE 'America/New_York' AS local_time,
    song_id || '-' || floor(epoch(local_time))::BIGINT AS unique_identifier
FROM (
    SELECT listener_id, fetched_at, page_id,
        generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item
    FROM pages
)
