SELECT sk_film_release, sk_genre
FROM ${film_genres}
JOIN ${film_dimension_load} USING (imdb_id_ref)
JOIN ${genre_dimension_load} USING (genre_name)
