WITH credits AS (FROM ${film_actors}),
main_genres AS (
    SELECT actor_name, genre_name AS main_genre
    FROM credits JOIN ${film_genres} USING (imdb_id_ref)
    GROUP BY actor_name, genre_name
    QUALIFY row_number() OVER (PARTITION BY actor_name ORDER BY count(*) DESC, genre_name) = 1
),
next_films AS (
    SELECT actor_name, imdb_id_ref AS next_film, release_date AS next_release
    FROM credits
    WHERE release_date >= DATE '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY actor_name ORDER BY release_date, imdb_id_ref) = 1
)
SELECT actor_name, count(*) AS films, min(release_date) AS first_release,
       max(release_date) AS last_release, main_genre, next_film, next_release
FROM credits LEFT JOIN main_genres USING (actor_name) LEFT JOIN next_films USING (actor_name)
GROUP BY ALL
