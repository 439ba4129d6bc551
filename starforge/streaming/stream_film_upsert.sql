SELECT release_snapshots.* EXCLUDE (snapshot_date, arrived_at),
       min(snapshot_date) OVER (PARTITION BY imdb_id_ref) AS first_seen,
       snapshot_date AS last_seen, sk_film_release
FROM release_snapshots LEFT JOIN film_keys USING (imdb_id_ref)
WHERE imdb_id_ref IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY imdb_id_ref
    ORDER BY snapshot_date DESC, release_date DESC, uk_release_id DESC, movie_title DESC,
             poster_url DESC NULLS LAST, genres DESC NULLS LAST, cast_members DESC NULLS LAST
) = 1
