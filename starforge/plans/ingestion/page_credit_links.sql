WITH credits AS (
    SELECT imdb_id_ref, page_id, group_no, entry_no, generate_subscripts(credits, 1) AS billing,
           regexp_replace(
               unnest(credits), '^[\s\pZ\v\x1c-\x1f\x85]+|[\s\pZ\v\x1c-\x1f\x85]+$', '', 'g'
           ) AS actor_name
    FROM ${page_entries}
)
SELECT imdb_id_ref, actor_name, min(billing)::INTEGER AS best_billing,
       count(DISTINCT (page_id, group_no, entry_no)) AS entries
FROM credits
WHERE imdb_id_ref <> '' AND actor_name <> ''
GROUP BY ALL
