SELECT position::INTEGER AS position, imdb_id_ref, movie_title, release_date, poster_url, genres,
       cast_members,
       position || '_' || left(regexp_replace(movie_title, '[^A-Za-z0-9 _-]', '', 'g'), 25)
           AS sheet_label,
       coalesce(poster_url LIKE 'http%', false) AS has_poster
FROM (
    SELECT *, row_number() OVER (ORDER BY release_date, imdb_id_ref) AS position
    FROM ${current_films}
    WHERE release_date - DATE '2026-01-01' BETWEEN 0 AND 730
)
WHERE position <= 20
