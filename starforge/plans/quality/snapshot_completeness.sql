WITH cells AS (
    SELECT snapshot_date,
           unnest(['uk_release_id', 'movie_title', 'release_date', 'imdb_id_ref', 'poster_url',
                   'genres', 'cast_members']) AS column_name,
           unnest([uk_release_id, movie_title, release_date::VARCHAR, imdb_id_ref, poster_url,
                   genres, cast_members]) AS cell
    FROM release_snapshots
)
SELECT snapshot_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, '[\s\pZ\v\x1c-\x1f\x85]*')) AS blank_count,
       count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
