SELECT *, abs(row_count - baseline) > abs(baseline) / 4 AS is_drift
FROM (
    SELECT *, median(row_count::DOUBLE) OVER recent AS baseline
    FROM ${daily_table_sizes}
    WINDOW recent AS (
        PARTITION BY target_table_name ORDER BY log_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER recent >= 3
)
