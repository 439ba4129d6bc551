SELECT row_number() OVER (
           ORDER BY run_time DESC, check_name, target_table_name, check_status NULLS LAST,
                    log_message NULLS LAST
       ) AS position,
       run_time, check_name, target_table_name, check_status, log_message
FROM quality_log
WHERE run_time >= TIMESTAMP '2026-01-05'
