WITH first_load AS (
    SELECT *, row_number() OVER (ORDER BY imdb_id_ref NULLS LAST, release_date) AS known_key
    FROM (SELECT DISTINCT imdb_id_ref, release_date FROM release_history)
)
SELECT coalesce(known_key, (SELECT count(*) FROM first_load) + row_number() OVER (
           PARTITION BY known_key IS NULL
           ORDER BY members.imdb_id_ref NULLS LAST, members.release_date
       )) AS sk_release,
       members.*, known_key IS NULL AS is_new
FROM (SELECT DISTINCT imdb_id_ref, release_date FROM release_snapshots) AS members
LEFT JOIN first_load ON members.imdb_id_ref IS NOT DISTINCT FROM first_load.imdb_id_ref
                    AND members.release_date = first_load.release_date
