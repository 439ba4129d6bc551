-- Each table's size per day, as that day's last row count check found it.
SELECT target_table_name, run_time::DATE AS log_date, actual_2 AS row_count
FROM quality_log
WHERE check_name = 'Row Count Match' AND actual_2 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY target_table_name, run_time::DATE ORDER BY run_time DESC, actual_2 DESC
) = 1
