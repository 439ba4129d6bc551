WITH links AS (FROM ${costar_links})
SELECT actor_name, coalesce(label, actor_name) AS network,
       count(*) OVER (PARTITION BY coalesce(label, actor_name)) AS network_size
FROM (SELECT DISTINCT actor_name FROM ${film_actors})
LEFT JOIN ${least_connected_node} ON node = actor_name
