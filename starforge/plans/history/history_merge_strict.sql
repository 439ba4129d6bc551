WITH stored AS (
    SELECT *, uk_release_id AS merge_key,
           json_array(movie_title, release_date, imdb_id_ref, poster_url, genres, cast_members)
               ::VARCHAR AS content
    FROM release_history
),
incoming AS (
    SELECT *, uk_release_id AS merge_key, snapshot_date AS run_date,
           json_array(movie_title, release_date, imdb_id_ref, poster_url, genres, cast_members)
               ::VARCHAR AS content
    FROM release_snapshots
)
FROM ${merged_history}
