SELECT imdb_id_ref, movie_title, poster_url, genres, cast_members,
       coalesce(
           sk_film_release,
           (SELECT coalesce(max(sk_film_release), 0) FROM film_keys) + row_number() OVER (
               PARTITION BY sk_film_release IS NULL ORDER BY valid_from_uda DESC, imdb_id_ref
           )
       ) AS sk_film_release
FROM ${current_films} LEFT JOIN film_keys USING (imdb_id_ref)
