SELECT genre_name,
       row_number() OVER (PARTITION BY genre_name ORDER BY films DESC, actor_name)::INTEGER
           AS position,
       actor_name, films, upcoming_films
FROM (
    SELECT genre_name, actor_name, count(*) AS films,
           count(*) FILTER (release_date >= DATE '2026-01-01') AS upcoming_films
    FROM ${film_actors} JOIN ${film_genres} USING (imdb_id_ref, release_date)
    GROUP BY ALL
)
QUALIFY position <= 10
