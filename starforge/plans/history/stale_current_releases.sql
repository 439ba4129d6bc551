WITH latest AS (FROM release_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()),
stale AS (
    SELECT DISTINCT uk_release_id, imdb_id_ref, release_date
    FROM release_history
    WHERE is_current_uda AND release_date >= (SELECT max(snapshot_date) FROM latest)
      AND uk_release_id NOT IN (SELECT uk_release_id FROM latest)
)
SELECT *,
       CASE WHEN EXISTS (FROM latest WHERE imdb_id_ref = stale.imdb_id_ref
                                       AND release_date = stale.release_date) THEN 'RESPELLED'
            WHEN EXISTS (FROM latest WHERE imdb_id_ref = stale.imdb_id_ref) THEN 'MOVED'
            ELSE 'UNLISTED' END AS reason,
       (SELECT max(release_date) FROM latest WHERE imdb_id_ref = stale.imdb_id_ref) AS listed_date,
       (SELECT max(snapshot_date) FROM release_snapshots WHERE uk_release_id = stale.uk_release_id)
           AS last_seen
FROM stale
