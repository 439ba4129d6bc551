-- Every usable rule gets its own copy of the rows. The copies are merged together, kept apart by
-- the rule's number, which travels in front of the merge key and in place of the listing id.
WITH rules AS MATERIALIZED (
    SELECT *, row_number() OVER () AS rule_no,
           list_position(['uk_release_id', 'movie_title', 'release_date', 'imdb_id_ref',
                          'poster_url', 'genres', 'cast_members'], merge_key) AS key_position,
           CASE WHEN merge_pattern IS DISTINCT FROM 'SCD2' THEN 'IGNORED'
                WHEN source_table = 'release_snapshots' AND key_position IS NOT NULL
                     AND target_schema IS NOT NULL AND target_table IS NOT NULL THEN 'MERGED'
                ELSE 'FAILED' END AS status
    FROM merge_rules
),
listings AS (
    SELECT *, [uk_release_id, movie_title, release_date::VARCHAR, imdb_id_ref, poster_url, genres,
               cast_members] AS cells
    FROM (FROM release_history UNION ALL BY NAME FROM release_snapshots)
),
copies AS (
    SELECT listings.* REPLACE (rule_no::VARCHAR AS uk_release_id), snapshot_date AS run_date,
           rule_no || ':' || cells[key_position] AS merge_key,
           array_to_string(cells[:key_position - 1] || cells[key_position + 1:], '') AS content
    FROM listings
    JOIN rules ON status = 'MERGED'
        AND (snapshot_date IS NOT NULL OR target_table = 'release_history')
),
stored AS (FROM copies WHERE snapshot_date IS NULL),
incoming AS (FROM copies WHERE snapshot_date IS NOT NULL),
sizes AS (
    SELECT uk_release_id::BIGINT AS rule_no, count(*) AS total_rows,
           count(*) FILTER (is_current_uda) AS current_rows
    FROM ${merged_history}
    GROUP BY ALL
)
SELECT target_schema, target_table, merge_pattern, status,
       if(status = 'MERGED', coalesce(total_rows, 0), NULL) AS total_rows,
       if(status = 'MERGED', coalesce(current_rows, 0), NULL) AS current_rows
FROM rules LEFT JOIN sizes USING (rule_no)
