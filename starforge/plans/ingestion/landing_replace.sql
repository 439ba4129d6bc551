SELECT * EXCLUDE (snapshot_date)
FROM ${ingest_releases}
QUALIFY snapshot_date = max(snapshot_date) OVER ()
