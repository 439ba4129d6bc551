WITH RECURSIVE feeds AS (
    SELECT DISTINCT source_table_name, target_table_name
    FROM quality_log
    WHERE source_table_name <> 'N/A'
),
tainted (table_name, hops, nearest_failure) USING KEY (table_name) AS (
    SELECT DISTINCT target_table_name, 0, target_table_name
    FROM quality_log
    WHERE check_status = 'FAIL' AND run_time >= TIMESTAMP '2026-01-12'
    UNION ALL
    SELECT target_table_name, min(hops) + 1, min(nearest_failure)
    FROM tainted JOIN feeds ON source_table_name = table_name
    WHERE target_table_name NOT IN (SELECT table_name FROM recurring.tainted)
    GROUP BY target_table_name
)
FROM tainted
