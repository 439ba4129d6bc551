WITH month_ends AS (
    SELECT last_day(make_date(2025, month, 1)) AS month_end FROM range(1, 13) AS months (month)
),
known AS (
    SELECT month_end, imdb_id_ref, release_date,
           date_trunc('month', release_date)::DATE AS release_month
    FROM release_history
    JOIN month_ends ON month_end BETWEEN valid_from_uda AND coalesce(valid_to_uda, 'infinity')
    WHERE imdb_id_ref IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month_end, imdb_id_ref ORDER BY valid_from_uda DESC, release_date DESC
    ) = 1
),
year_end AS (
    SELECT imdb_id_ref, release_month AS final_month FROM known WHERE month_end = DATE '2025-12-31'
)
SELECT month_end, release_month, count(*) AS films,
       count(*) FILTER (final_month = release_month) AS kept,
       count(*) FILTER (final_month > release_month) AS later,
       count(*) FILTER (final_month < release_month) AS earlier
FROM known LEFT JOIN year_end USING (imdb_id_ref)
WHERE release_date > month_end
GROUP BY ALL
