WITH punctual AS (FROM release_snapshots WHERE arrived_at::DATE <= snapshot_date),
versions AS (
    SELECT *, true AS is_before
    FROM (WITH release_snapshots AS (FROM punctual) FROM ${release_history_merge})
    UNION ALL
    SELECT *, false FROM ${release_history_merge}
)
SELECT * EXCLUDE (is_before), count(*) FILTER (is_before) AS copies_before,
       count(*) FILTER (NOT is_before) AS copies_after
FROM versions
GROUP BY ALL
HAVING copies_before <> copies_after
