WITH fetched AS (FROM calendar_pages)
SELECT page_id, 0 AS group_no, 0 AS entry_no, status AS reason, NULL::VARCHAR AS imdb_id_ref
FROM ${page_payloads}
WHERE status IN ('NO_PAYLOAD', 'BAD_JSON')
UNION ALL
SELECT page_id, group_no, entry_no,
       CASE WHEN coalesce(imdb_id_ref, '') = '' THEN 'NO_ID'
            WHEN coalesce(movie_title, '') = '' THEN 'NO_TITLE'
            WHEN release_date IS NULL THEN 'BAD_DATE' END AS reason,
       imdb_id_ref
FROM ${page_entries}
WHERE reason IS NOT NULL
