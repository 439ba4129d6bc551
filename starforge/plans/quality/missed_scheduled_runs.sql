WITH days AS (
    SELECT unnest(generate_series(min(run_time)::DATE, max(run_time)::DATE, INTERVAL 1 DAY))::DATE
        AS due_date
    FROM quality_log
),
due AS (FROM job_schedule JOIN days ON ${rule_is_due} WHERE layer = 'silver'),
runs AS (SELECT DISTINCT job_name, run_time::DATE AS last_run_date FROM quality_log)
SELECT step_id, due_date, notebook_path, last_run_date
FROM due ASOF LEFT JOIN runs ON notebook_path = job_name AND due_date >= last_run_date
WHERE last_run_date IS DISTINCT FROM due_date
