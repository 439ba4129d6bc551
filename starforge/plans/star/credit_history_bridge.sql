-- Every day is listed, up to one past the last bound, which stands for all later days.
WITH span AS (
    SELECT min(valid_from_uda) AS first_day,
           greatest(max(valid_from_uda), max(valid_to_uda)) + 1 AS last_day
    FROM release_history
),
days AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS day, last_day FROM span
),
casts AS (
    SELECT imdb_id_ref, day, last_day, cast_members AS name_list
    FROM release_history
    JOIN days ON day BETWEEN valid_from_uda AND coalesce(valid_to_uda, 'infinity')
    WHERE imdb_id_ref IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY imdb_id_ref, day
        ORDER BY valid_from_uda DESC, release_date DESC, uk_release_id DESC, movie_title DESC,
                 poster_url DESC NULLS LAST, genres DESC NULLS LAST, cast_members DESC NULLS LAST
    ) = 1
),
names AS (
    SELECT name_list, unnest(${names_in_list}) AS name FROM (SELECT DISTINCT name_list FROM casts)
),
credits AS (
    SELECT imdb_id_ref, name AS actor_name, day, last_day,
           day - row_number() OVER (PARTITION BY imdb_id_ref, name ORDER BY day)::INT AS spell
    FROM casts JOIN names USING (name_list)
)
SELECT imdb_id_ref, actor_name,
       row_number() OVER (PARTITION BY imdb_id_ref, actor_name ORDER BY spell)::INT AS spell_no,
       min(day) AS credited_from, nullif(max(day), max(last_day)) AS credited_to
FROM credits
GROUP BY imdb_id_ref, actor_name, spell
