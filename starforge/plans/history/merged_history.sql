-- Merges the enclosing statement's "incoming" snapshots into its "stored" history, literally one
-- snapshot after another. Both have a merge_key and a content; "incoming" also has a run_date.
-- A row of nulls keeps the recursion going while the history is empty.
WITH RECURSIVE steps AS (
    SELECT snapshot_date, run_date, row_number() OVER (ORDER BY snapshot_date) AS step
    FROM (SELECT DISTINCT snapshot_date, run_date FROM incoming)
),
states AS (
    SELECT 0::BIGINT AS step, merge_key, content, uk_release_id, movie_title, release_date,
           imdb_id_ref, poster_url, genres, cast_members,
           valid_from_uda, valid_to_uda, is_current_uda
    FROM (FROM stored UNION ALL BY NAME SELECT NULL AS is_current_uda)
    UNION ALL (
        WITH today AS (FROM steps WHERE step - 1 IN (SELECT step FROM states)),
        arrivals AS (SELECT incoming.*, step FROM incoming JOIN today USING (snapshot_date)),
        changed AS (
            SELECT DISTINCT merge_key
            FROM (SELECT DISTINCT merge_key, content FROM arrivals) AS arriving
            JOIN (SELECT DISTINCT merge_key, content FROM states WHERE is_current_uda) AS held
                USING (merge_key)
            WHERE arriving.content <> held.content
        ),
        after_closing AS (
            SELECT states.* REPLACE (
                today.step AS step,
                if(is_current_uda AND changed.merge_key IS NOT NULL, run_date - 1, valid_to_uda)
                    AS valid_to_uda,
                is_current_uda AND changed.merge_key IS NULL AS is_current_uda
            )
            FROM states
            JOIN today ON today.step = states.step + 1
            LEFT JOIN changed ON changed.merge_key = states.merge_key
        )
        FROM after_closing
        UNION ALL
        SELECT step, merge_key, content, uk_release_id, movie_title, release_date, imdb_id_ref,
               poster_url, genres, cast_members, run_date, NULL, true
        FROM arrivals
        ANTI JOIN (FROM after_closing WHERE is_current_uda) USING (merge_key)
    )
)
SELECT * EXCLUDE (step, merge_key, content)
FROM states
WHERE step = (SELECT count(*) FROM steps) AND is_current_uda IS NOT NULL
