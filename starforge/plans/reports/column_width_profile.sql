WITH lengths AS (
    SELECT 'release_snapshots' AS table_name, *
    FROM (
        SELECT coalesce(max(length(COLUMNS(* EXCLUDE (snapshot_date, arrived_at))::VARCHAR)), 0)
        FROM release_snapshots
    ) UNPIVOT (longest FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'quality_log', *
    FROM (
        SELECT coalesce(max(length(COLUMNS(* EXCLUDE (run_time))::VARCHAR)), 0) FROM quality_log
    ) UNPIVOT (longest FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, longest::INTEGER AS longest,
       least(greatest(longest, length(column_name)) + 2, 50)::INTEGER AS width
FROM lengths
