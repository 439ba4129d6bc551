SELECT * EXCLUDE (is_current_uda)
FROM release_history
WHERE imdb_id_ref IS NOT NULL
  AND DATE '2025-09-30' BETWEEN valid_from_uda AND coalesce(valid_to_uda, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY imdb_id_ref
    ORDER BY valid_from_uda DESC, release_date DESC, uk_release_id DESC, movie_title DESC,
             poster_url DESC NULLS LAST, genres DESC NULLS LAST, cast_members DESC NULLS LAST,
             valid_to_uda DESC NULLS LAST
) = 1
