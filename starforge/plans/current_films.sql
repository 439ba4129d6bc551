-- The latest current history row of every film.
SELECT * EXCLUDE (valid_to_uda, is_current_uda)
FROM release_history
WHERE is_current_uda AND imdb_id_ref IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY imdb_id_ref
    ORDER BY valid_from_uda DESC, release_date DESC, uk_release_id DESC, movie_title DESC,
             poster_url DESC NULLS LAST, genres DESC NULLS LAST, cast_members DESC NULLS LAST
) = 1
