-- Every entry of every calendar page, with its fields read and its date parsed.
WITH fetched AS (FROM calendar_pages),
page_groups AS (
    SELECT page_id, fetched_at, generate_subscripts(page_groups, 1) AS group_no,
           json_extract(unnest(page_groups), '$.entries[*]') AS entries
    FROM ${page_payloads}
),
entries AS (
    SELECT page_id, fetched_at, group_no, generate_subscripts(entries, 1) AS entry_no,
           unnest(entries) AS entry
    FROM page_groups
),
fields AS (
    SELECT page_id, group_no::INTEGER AS group_no, entry_no::INTEGER AS entry_no,
           fetched_at::DATE AS snapshot_date,
           entry ->> '$.id' AS imdb_id_ref,
           CASE json_type(entry, '$.titleText')
               WHEN 'VARCHAR' THEN entry ->> '$.titleText'
               ELSE entry ->> '$.titleText.text' END AS movie_title,
           CASE json_type(entry, '$.releaseDate')
               WHEN 'VARCHAR' THEN entry ->> '$.releaseDate'
               ELSE printf('%04d-%02d-%02d',
                           (entry ->> '$.releaseDate.year')::INTEGER,
                           (entry ->> '$.releaseDate.month')::INTEGER,
                           (entry ->> '$.releaseDate.day')::INTEGER) END AS date_text,
           entry ->> '$.titleType.text' AS title_type,
           entry ->> '$.imageModel.url' AS poster_url,
           [genre FOR genre IN json_extract_string(entry, '$.genres[*]') IF genre IS NOT NULL]
               AS genre_items,
           [json_extract_string(credit, '$.text')
            FOR credit IN json_extract(entry, '$.principalCredits[*]')] AS credits
    FROM entries
)
SELECT *, [name FOR name IN credits IF name <> ''] AS credited,
       CASE WHEN regexp_full_match(date_text, '(?s)\d{4}-\d\d-\d\d(T\d.*)?')
                THEN try_cast(date_text[1:10] AS DATE)
            WHEN regexp_full_match(date_text, '(?s)[A-Z][a-z]{2}, \d\d [A-Z][a-z]{2} \d{4} \d.*')
                THEN try_strptime(date_text[6:16], '%d %b %Y')::DATE
       END AS release_date
FROM fields
