SELECT actor_name,
       coalesce(
           sk_actor,
           (SELECT coalesce(max(sk_actor), 0) FROM actor_keys)
               + row_number() OVER (PARTITION BY sk_actor IS NULL ORDER BY actor_name)
       ) AS sk_actor
FROM (SELECT DISTINCT actor_name FROM ${film_actors})
LEFT JOIN actor_keys USING (actor_name)
