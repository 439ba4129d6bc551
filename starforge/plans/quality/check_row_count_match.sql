SELECT snapshot_date, 'Row Count Match' AS check_name,
       if(actual_1 = actual_2, 'PASS', 'FAIL') AS check_status, actual_1, actual_2,
       0::BIGINT AS threshold,
       if(actual_1 = actual_2, format('Counts match ({})', actual_2),
          format('Mismatch: Source has {}, Target has {}', actual_1, actual_2)) AS log_message
FROM (
    SELECT snapshot_date, count(*) AS actual_1,
           count(*) FILTER (arrived_at::DATE <= snapshot_date) AS actual_2
    FROM release_snapshots
    GROUP BY ALL
)
