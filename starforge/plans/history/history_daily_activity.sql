WITH days AS (
    SELECT unnest(generate_series(min(valid_from_uda), max(valid_from_uda), INTERVAL 1 DAY))::DATE
        AS day
    FROM release_history
),
versions AS (FROM release_history WHERE coalesce(valid_to_uda >= valid_from_uda, true)),
covered AS (
    SELECT day, count(*) AS valid_versions, count(DISTINCT imdb_id_ref) AS valid_films
    FROM ${version_days}
    GROUP BY ALL
)
SELECT day AS activity_date,
       (SELECT count(*) FROM versions WHERE valid_from_uda = day) AS opened,
       (SELECT count(*) FROM versions WHERE valid_to_uda = day) AS ended,
       coalesce(valid_versions, 0) AS valid_versions, coalesce(valid_films, 0) AS valid_films
FROM days LEFT JOIN covered USING (day)
