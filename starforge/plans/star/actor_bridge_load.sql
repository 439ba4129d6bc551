SELECT sk_film_release, sk_actor
FROM ${film_actors}
JOIN ${film_dimension_load} USING (imdb_id_ref)
JOIN ${actor_dimension_load} USING (actor_name)
