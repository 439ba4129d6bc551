WITH surplus (target_table_name, actual_1) AS (
    SELECT 'release_snapshots', count(*) - count(DISTINCT t) FROM release_snapshots AS t
    UNION ALL SELECT 'release_history', count(*) - count(DISTINCT t) FROM release_history AS t
    UNION ALL SELECT 'quality_log', count(*) - count(DISTINCT t) FROM quality_log AS t
    UNION ALL SELECT 'calendar_pages', count(*) - count(DISTINCT t) FROM calendar_pages AS t
    UNION ALL SELECT 'film_keys', count(*) - count(DISTINCT t) FROM film_keys AS t
)
SELECT target_table_name, 'N/A' AS source_table_name, 'Duplicate Row Check' AS check_name,
       if(actual_1 = 0, 'PASS', 'FAIL') AS check_status, actual_1, NULL::BIGINT AS actual_2,
       0::BIGINT AS threshold,
       if(actual_1 = 0, 'No duplicate rows found', format('Found {} duplicate rows', actual_1))
           AS log_message
FROM surplus
