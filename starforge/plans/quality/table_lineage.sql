SELECT source_table_name, target_table_name, job_name, min(run_time) AS first_logged,
       max(run_time) AS last_logged, count(*) FILTER (check_status = 'FAIL') AS failed_checks,
       (SELECT min(step_id) FROM job_schedule WHERE is_active AND notebook_path = job_name)
           AS step_id
FROM quality_log
WHERE source_table_name <> 'N/A'
GROUP BY source_table_name, target_table_name, job_name
