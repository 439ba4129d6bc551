SELECT target_table_name, first_date, last_date, 'Date Range Count' AS check_name,
       if(actual_1 = actual_2, 'PASS', 'FAIL') AS check_status, actual_1, actual_2,
       0::BIGINT AS threshold,
       if(actual_1 = actual_2, 'Row count matches calculation',
          format('Mismatch: Generated {} days, expected {}', actual_1, actual_2)) AS log_message
FROM (
    SELECT target_table_name, min(run_time)::DATE AS first_date, max(run_time)::DATE AS last_date,
           count(DISTINCT run_time::DATE) AS actual_1, last_date - first_date + 1 AS actual_2
    FROM quality_log
    GROUP BY target_table_name
)
