WITH members (dimension, member, films) AS (
    SELECT 'film', imdb_id_ref, count(*) FROM ${current_films} GROUP BY ALL
    UNION ALL SELECT 'actor', actor_name, count(*) FROM ${film_actors} GROUP BY ALL
    UNION ALL SELECT 'genre', genre_name, count(*) FROM ${film_genres} GROUP BY ALL
),
keyed (dimension, member) AS (
    SELECT 'film', imdb_id_ref FROM film_keys
    UNION ALL SELECT 'actor', actor_name FROM actor_keys
    UNION ALL SELECT 'genre', genre_name FROM genre_keys
)
SELECT dimension, 'NO_KEY' AS problem, member, films
FROM members ANTI JOIN keyed USING (dimension, member)
UNION ALL
SELECT dimension, 'UNUSED_KEY', member, 0 FROM keyed ANTI JOIN members USING (dimension, member)
UNION ALL
SELECT 'date', 'OUTSIDE_CALENDAR', release_date::VARCHAR, count(*)
FROM ${current_films}
WHERE release_date NOT BETWEEN DATE '2025-01-01' AND DATE '2028-01-01'
GROUP BY ALL
