SELECT week_start, check_name, count(*) AS checks,
       count(*) FILTER (check_status = 'PASS') AS passed,
       count(*) FILTER (check_status = 'FAIL') AS failed,
       max(run_time) FILTER (check_status = 'FAIL') AS last_failure
FROM (SELECT *, run_time::DATE - unnest(range(7))::INTEGER AS week_start FROM quality_log)
GROUP BY ALL
