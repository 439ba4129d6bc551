WITH stored AS (
    SELECT *, uk_release_id AS merge_key, ${listing_content} AS content FROM release_history
),
incoming AS (
    SELECT *, uk_release_id AS merge_key, ${listing_content} AS content,
           DATE '2026-01-12' AS run_date
    FROM release_snapshots
)
FROM ${merged_history}
