WITH RECURSIVE links AS (FROM ${costar_links}),
actors AS (SELECT actor_name, count(*) AS films FROM ${film_actors} GROUP BY ALL),
reached (actor_name, hops, via) USING KEY (actor_name) AS (
    (SELECT actor_name, 0, NULL::VARCHAR FROM actors ORDER BY films DESC, actor_name LIMIT 1)
    UNION ALL
    SELECT b, min(hops) + 1, min(a)
    FROM reached JOIN links ON a = actor_name
    WHERE b NOT IN (SELECT actor_name FROM recurring.reached)
    GROUP BY b
)
SELECT actor_name, hops, via FROM actors LEFT JOIN reached USING (actor_name)
