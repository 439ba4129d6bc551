-- One row per current film and actor.
SELECT imdb_id_ref, movie_title, release_date, unnest(${names_in_list}) AS actor_name
FROM (SELECT *, cast_members AS name_list FROM ${current_films})
