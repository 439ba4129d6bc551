WITH credits AS (SELECT *, count(*) OVER (PARTITION BY actor_name) AS films FROM ${film_actors})
SELECT a.actor_name AS actor_a, b.actor_name AS actor_b, count(*) AS shared_films,
       max(a.release_date) AS latest_release, count(*) / (a.films + b.films - count(*)) AS overlap
FROM credits AS a JOIN credits AS b USING (imdb_id_ref)
WHERE a.actor_name < b.actor_name
GROUP BY a.actor_name, b.actor_name, a.films, b.films
HAVING count(*) >= 2
