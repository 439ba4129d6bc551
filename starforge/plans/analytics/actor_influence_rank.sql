WITH RECURSIVE links AS (FROM ${costar_links}),
scores AS (
    SELECT 0 AS iteration, a AS actor_name, count(*) AS costars, 1::DOUBLE AS score
    FROM links
    GROUP BY a
    UNION ALL
    SELECT iteration + 1, b, count(*), 0.15 + 0.85 * sum(score / costars)
    FROM scores JOIN links ON a = actor_name
    WHERE iteration < 20
    GROUP BY iteration, b
)
SELECT actor_name, costars, score FROM scores WHERE iteration = 20
