WITH days AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2028-01-01', INTERVAL 1 DAY))::DATE AS d
),
films AS (FROM ${current_films} WHERE release_date IN (FROM days))
SELECT d AS date_actual,
       (SELECT count(*) FROM films WHERE release_date = d) AS releases,
       (SELECT count(*) FROM films WHERE release_date BETWEEN d - 6 AND d) AS releases_7_days,
       (SELECT count(*) FROM films WHERE release_date BETWEEN date_trunc('month', d) AND d)
           AS month_to_date,
       if(d - 364 IN (FROM days), (SELECT count(*) FROM films WHERE release_date = d - 364), NULL)
           AS releases_year_before
FROM days
