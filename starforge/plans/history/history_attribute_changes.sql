WITH kept AS (
    FROM release_history
    WHERE coalesce(valid_to_uda >= valid_from_uda, true)
    QUALIFY row_number() OVER (
        PARTITION BY uk_release_id, valid_from_uda
        ORDER BY movie_title DESC, poster_url DESC NULLS LAST, genres DESC NULLS LAST,
                 cast_members DESC NULLS LAST
    ) = 1
),
cells AS (
    SELECT uk_release_id, valid_from_uda AS changed_on,
           unnest(['movie_title', 'poster_url', 'genres', 'cast_members']) AS column_name,
           unnest([movie_title, poster_url, genres, cast_members]) AS new_value
    FROM kept
)
SELECT uk_release_id, changed_on, column_name, lag(new_value) OVER loads AS old_value, new_value,
       (changed_on - lag(changed_on) OVER loads)::INTEGER AS days_since_previous
FROM cells
WINDOW loads AS (PARTITION BY uk_release_id, column_name ORDER BY changed_on)
QUALIFY days_since_previous IS NOT NULL AND old_value IS DISTINCT FROM new_value
