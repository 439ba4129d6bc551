WITH announced AS (
    SELECT imdb_id_ref, valid_from_uda AS changed_on, max(release_date) AS new_date
    FROM release_history
    WHERE imdb_id_ref IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(new_date) OVER film AS old_date, first_value(new_date) OVER film AS first_date
    FROM announced
    WINDOW film AS (PARTITION BY imdb_id_ref ORDER BY changed_on)
)
SELECT imdb_id_ref, changed_on, old_date, new_date, (new_date - old_date)::INTEGER AS shift_days,
       row_number() OVER (PARTITION BY imdb_id_ref ORDER BY changed_on)::INTEGER AS move_no,
       (new_date - first_date)::INTEGER AS total_shift_days
FROM compared
WHERE old_date <> new_date
