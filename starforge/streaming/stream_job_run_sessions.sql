WITH flagged AS (
    SELECT *, run_time > lag(run_time) OVER (PARTITION BY job_name ORDER BY run_time)
                         + INTERVAL 30 MINUTE AS starts_run
    FROM quality_log
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY job_name ORDER BY run_time) AS run_no
    FROM flagged
)
SELECT job_name, min(run_time) AS started_at, max(run_time) AS ended_at, count(*) AS checks,
       count(*) FILTER (check_status = 'FAIL') AS failed
FROM numbered
GROUP BY job_name, run_no
