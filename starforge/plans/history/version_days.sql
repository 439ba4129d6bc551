-- Every history row once for each day that it covers. An open end counts up to the latest load.
SELECT uk_release_id, imdb_id_ref,
       unnest(generate_series(
           valid_from_uda,
           coalesce(valid_to_uda, (SELECT max(valid_from_uda) FROM release_history)),
           INTERVAL 1 DAY
       ))::DATE AS day
FROM release_history
