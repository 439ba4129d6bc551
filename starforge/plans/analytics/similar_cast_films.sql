WITH credits AS (
    SELECT imdb_id_ref, actor_name, count(*) OVER (PARTITION BY imdb_id_ref) AS actors
    FROM ${film_actors}
    QUALIFY actors >= 3
)
SELECT a.imdb_id_ref AS film_a, b.imdb_id_ref AS film_b, count(*)::INTEGER AS shared_actors,
       count(*) / (a.actors + b.actors - count(*)) AS similarity
FROM credits AS a JOIN credits AS b USING (actor_name)
WHERE a.imdb_id_ref < b.imdb_id_ref
GROUP BY a.imdb_id_ref, b.imdb_id_ref, a.actors, b.actors
HAVING 5 * count(*) >= 3 * (a.actors + b.actors - count(*))
