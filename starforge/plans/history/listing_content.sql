-- An expression: a listing's content as one text, null as empty.
concat(movie_title, release_date, imdb_id_ref, poster_url, genres, cast_members)
