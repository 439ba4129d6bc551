SELECT imdb_id_ref, position,
       position || '_' || left(regexp_replace(movie_title, '[^A-Za-z0-9 _-]', '', 'g'), 25)
           AS sheet_label,
       left(regexp_replace(movie_title, '[^\pL\pN _-]', '', 'g'), 31) AS unicode_label,
       coalesce(poster_url LIKE 'http%', false) AS has_poster
FROM (
    SELECT *, row_number() OVER (ORDER BY release_date, imdb_id_ref) AS position
    FROM ${current_films}
)
