-- Whether each film was listed for a new date within 90 days of its first load.
WITH listings AS (
    SELECT *, min(valid_from_uda) OVER (PARTITION BY imdb_id_ref) AS first_listed
    FROM release_history
    WHERE imdb_id_ref IS NOT NULL
),
first_dates AS (
    SELECT imdb_id_ref, list(release_date) AS dates
    FROM listings
    WHERE valid_from_uda = first_listed
    GROUP BY ALL
)
SELECT imdb_id_ref, first_listed,
       CASE WHEN first_listed <= DATE '2025-10-02' THEN bool_or(
           valid_from_uda - first_listed BETWEEN 1 AND 90 AND NOT list_contains(dates, release_date)
       ) END AS moved
FROM listings JOIN first_dates USING (imdb_id_ref)
GROUP BY imdb_id_ref, first_listed
