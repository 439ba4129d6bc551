WITH rejects AS (
    SELECT fetched_at::DATE AS snapshot_date, entry_no
    FROM ${ingest_rejects} JOIN calendar_pages USING (page_id)
),
outcomes (snapshot_date, outcome) AS (
    SELECT snapshot_date, if(entry_no = 0, 'unusable', 'rejected') FROM rejects
    UNION ALL SELECT snapshot_date, 'entry' FROM ${page_entries}
    UNION ALL SELECT snapshot_date, 'landed' FROM ${ingest_releases}
)
SELECT snapshot_date, unusable_pages, entries, rejected, entries - rejected - landed AS past, landed
FROM (
    SELECT snapshot_date, count(*) FILTER (outcome = 'unusable') AS unusable_pages,
           count(*) FILTER (outcome = 'entry') AS entries,
           count(*) FILTER (outcome = 'rejected') AS rejected,
           count(*) FILTER (outcome = 'landed') AS landed
    FROM outcomes
    GROUP BY ALL
)
