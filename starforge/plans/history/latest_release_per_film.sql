SELECT films.*, (
    SELECT count(*) FROM release_history
    WHERE is_current_uda AND imdb_id_ref = films.imdb_id_ref
) AS current_rows
FROM ${current_films} AS films
