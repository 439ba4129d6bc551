-- A row begins a fused interval unless an earlier row of the same content reaches it.
WITH versions AS (
    SELECT *, json_array(uk_release_id, movie_title, release_date, imdb_id_ref, poster_url, genres,
                         cast_members)::VARCHAR AS content
    FROM release_history
    WHERE coalesce(valid_to_uda >= valid_from_uda, true)
),
beginnings AS (
    SELECT DISTINCT content, valid_from_uda AS begins
    FROM versions AS later
    WHERE NOT EXISTS (
        FROM versions AS earlier
        WHERE earlier.content = later.content AND earlier.valid_from_uda < later.valid_from_uda
          AND coalesce(earlier.valid_to_uda >= later.valid_from_uda - 1, true)
    )
)
SELECT uk_release_id, movie_title, release_date, imdb_id_ref, poster_url, genres, cast_members,
       begins AS valid_from_uda,
       if(count(valid_to_uda) = count(*), max(valid_to_uda), NULL) AS valid_to_uda,
       bool_or(is_current_uda) AS is_current_uda, count(*) AS fused_rows
FROM versions
ASOF JOIN beginnings ON versions.content = beginnings.content AND versions.valid_from_uda >= begins
GROUP BY ALL
