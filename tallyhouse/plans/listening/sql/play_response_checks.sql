-- uses: answer_items
SELECT page_id, listener_id,
    CASE
        WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN json_type(answer, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
        WHEN items IS NULL THEN 'empty'
        ELSE 'ok'
    END AS status,
    coalesce(items, 0)::INT AS item_count, coalesce(usable, 0)::INT AS usable_items,
    status = 'ok' AS passed
FROM (SELECT *, if(json_valid(json_text), json_text, NULL) AS answer FROM play_responses)
LEFT JOIN (
    SELECT page_id, count(*) AS items, count(unique_identifier) AS usable
    FROM answer_items
    GROUP BY ALL
) USING (page_id)
