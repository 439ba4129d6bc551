WITH listed AS (
    SELECT imdb_id_ref, snapshot_date, max(release_date) AS new_date
    FROM release_snapshots
    WHERE imdb_id_ref IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT listed.*,
           coalesce(lag(new_date) OVER (PARTITION BY imdb_id_ref ORDER BY snapshot_date),
                    release_date) AS old_date
    FROM listed LEFT JOIN ${current_films} USING (imdb_id_ref)
)
SELECT imdb_id_ref, snapshot_date,
       CASE WHEN new_date > old_date THEN 'DELAYED'
            WHEN new_date < old_date THEN 'ADVANCED'
            ELSE 'ANNOUNCED' END AS alert,
       old_date, new_date
FROM compared
WHERE old_date IS DISTINCT FROM new_date
