-- Every two different actors who share a film, in both directions.
WITH credits AS (FROM ${film_actors})
SELECT DISTINCT one.actor_name AS a, other.actor_name AS b
FROM credits AS one JOIN credits AS other USING (imdb_id_ref)
WHERE one.actor_name <> other.actor_name
