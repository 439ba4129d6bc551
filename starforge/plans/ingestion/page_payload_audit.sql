WITH fetched AS (
    SELECT 'calendar_pages' AS source, page_id, html FROM calendar_pages
    UNION ALL
    SELECT 'pages', page_id, html FROM pages
)
SELECT source, page_id, status, length(payload)::INTEGER AS payload_chars,
       coalesce(len(page_groups), 0)::INTEGER AS group_count,
       coalesce(list_sum([json_array_length(g, '$.entries') FOR g IN page_groups]), 0)::INTEGER
           AS entry_count
FROM ${page_payloads}
