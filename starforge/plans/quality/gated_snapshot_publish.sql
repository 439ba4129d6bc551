WITH runs AS (
    SELECT snapshot_date, count(*) AS candidate_rows,
           count(*) - count(DISTINCT row(
               uk_release_id, movie_title, release_date, imdb_id_ref, poster_url, genres,
               cast_members
           )) AS duplicates
    FROM release_snapshots
    GROUP BY ALL
),
published AS (
    SELECT snapshot_date AS published_date, candidate_rows AS published_rows
    FROM runs
    WHERE duplicates = 0
)
SELECT snapshot_date, duplicates, if(duplicates = 0, 'PASS', 'FAIL') AS check_status,
       if(duplicates = 0, 'No duplicate rows found', format('Found {} duplicate rows', duplicates))
           AS log_message,
       published_date, published_rows
FROM runs ASOF LEFT JOIN published ON snapshot_date >= published_date
