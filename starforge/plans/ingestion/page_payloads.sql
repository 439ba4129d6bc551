-- The payload and groups of every row of the enclosing statement's table "fetched".
SELECT * EXCLUDE (html),
       CASE WHEN json_valid(payload) THEN json_extract(payload, '$.props.pageProps.groups[*]') END
           AS page_groups,
       CASE WHEN payload IS NULL THEN 'NO_PAYLOAD'
            WHEN NOT json_valid(payload) THEN 'BAD_JSON'
            WHEN len(page_groups) = 0 THEN 'NO_GROUPS'
            ELSE 'OK' END AS status
FROM (
    SELECT *, regexp_extract_all(
        html, '(?s)<script id="__NEXT_DATA__" type="application/json">(.*?)</script>', 1
    )[1] AS payload
    FROM fetched
)
