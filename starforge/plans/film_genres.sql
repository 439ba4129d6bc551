-- One row per current film and genre.
SELECT imdb_id_ref, release_date, unnest(${names_in_list}) AS genre_name
FROM (SELECT *, genres AS name_list FROM ${current_films})
