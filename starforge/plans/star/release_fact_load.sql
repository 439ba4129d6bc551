SELECT sk_film_release, strftime(release_date, '%Y%m%d')::INTEGER AS sk_date,
       1::BIGINT AS release_count
FROM ${current_films} JOIN ${film_dimension_load} USING (imdb_id_ref)
