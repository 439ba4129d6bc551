WITH steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM release_snapshots)
    QUALIFY previous_date IS NOT NULL
),
listings AS (
    SELECT snapshot_date AS day, uk_release_id, count(*) AS copies,
           max(release_date) AS last_release,
           list_sort(list(DISTINCT json_array(
               movie_title, release_date, imdb_id_ref, poster_url, genres, cast_members
           )::VARCHAR)) AS content
    FROM release_snapshots
    GROUP BY ALL
),
earlier AS (FROM steps JOIN listings ON day = previous_date),
later AS (FROM steps JOIN listings ON day = snapshot_date)
SELECT snapshot_date, uk_release_id, previous_date,
       CASE WHEN earlier.copies IS NULL THEN 'ADDED'
            WHEN later.copies IS NOT NULL THEN 'CHANGED'
            WHEN earlier.last_release < snapshot_date THEN 'RELEASED'
            ELSE 'REMOVED' END AS change,
       coalesce(earlier.copies, 0) AS rows_before, coalesce(later.copies, 0) AS rows_after
FROM earlier FULL JOIN later USING (snapshot_date, previous_date, uk_release_id)
WHERE earlier.content IS DISTINCT FROM later.content
