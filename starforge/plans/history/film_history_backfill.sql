WITH states AS (
    SELECT * EXCLUDE (arrived_at),
           json_array(release_date, uk_release_id, movie_title, poster_url, genres, cast_members)
               ::VARCHAR AS content
    FROM release_snapshots
    WHERE imdb_id_ref IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY imdb_id_ref, snapshot_date
        ORDER BY release_date DESC, uk_release_id DESC, movie_title DESC,
                 poster_url DESC NULLS LAST, genres DESC NULLS LAST, cast_members DESC NULLS LAST
    ) = 1
),
openings AS (
    FROM states
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY imdb_id_ref ORDER BY snapshot_date)
)
SELECT * EXCLUDE (snapshot_date, content), snapshot_date AS valid_from_uda,
       lead(snapshot_date) OVER film - 1 AS valid_to_uda,
       lead(snapshot_date) OVER film IS NULL AS is_current_uda
FROM openings
WINDOW film AS (PARTITION BY imdb_id_ref ORDER BY snapshot_date)
