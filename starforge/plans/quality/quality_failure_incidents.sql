-- Failures belong to one incident if the same success is the next one after them.
WITH results AS (
    SELECT target_table_name, check_name, run_time, bool_or(check_status = 'FAIL') AS failed
    FROM quality_log
    WHERE check_status IN ('PASS', 'FAIL')
    GROUP BY ALL
),
failures AS (
    SELECT *, min(run_time) FILTER (NOT failed) OVER (
        PARTITION BY target_table_name, check_name ORDER BY run_time DESC
    ) AS recovered_at
    FROM results
    QUALIFY failed
)
SELECT target_table_name, check_name, min(run_time) AS started_at, max(run_time) AS last_failed_at,
       count(*) AS failed_results, recovered_at
FROM failures
GROUP BY ALL
