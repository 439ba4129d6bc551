WITH films AS (
    SELECT imdb_id_ref, release_date, ${names_in_list} AS genre_names
    FROM (SELECT *, genres AS name_list FROM ${current_films})
)
SELECT film.imdb_id_ref, film.release_date,
       count(*) FILTER (rival.release_date = film.release_date) - 1 AS same_day,
       count(*) - 1 AS nearby,
       count(*) FILTER (
           rival.imdb_id_ref <> film.imdb_id_ref
           AND list_has_any(rival.genre_names, film.genre_names)
       ) AS nearby_same_genre
FROM films AS film
JOIN films AS rival ON rival.release_date BETWEEN film.release_date - 3 AND film.release_date + 3
WHERE film.release_date >= DATE '2026-01-01'
GROUP BY ALL
