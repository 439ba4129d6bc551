WITH days AS (
    SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE
        AS due_date
)
SELECT step_id, due_date, upper(coalesce(job_frequency, 'DAILY')) AS frequency,
       row_number() OVER (PARTITION BY due_date ORDER BY step_id) AS run_order
FROM job_schedule JOIN days ON ${rule_is_due}
