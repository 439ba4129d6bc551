WITH genres AS (
    SELECT *, count(*) OVER (PARTITION BY genre_name) AS in_genre,
           count(DISTINCT imdb_id_ref) OVER () AS total
    FROM ${film_genres}
)
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS films,
       count(*) / a.total AS support, count(*) / a.in_genre AS confidence,
       count(*) / a.in_genre / (b.in_genre / a.total) AS lift
FROM genres AS a JOIN genres AS b USING (imdb_id_ref)
WHERE a.genre_name <> b.genre_name
GROUP BY a.genre_name, b.genre_name, a.total, a.in_genre, b.in_genre
