SELECT imdb_id_ref, strftime(release_date, '%d-%b-%Y') AS release_date_text, movie_title,
       poster_url, genres, cast_members
FROM ${current_films}
