SELECT DISTINCT snapshot_date, * EXCLUDE (snapshot_date, arrived_at)
FROM release_snapshots
WHERE arrived_at::DATE <= snapshot_date + 2
