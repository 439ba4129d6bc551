WITH windows AS (
    SELECT doc_id, place, bytes[place:place + 49] AS ahead
    FROM (SELECT doc_id, encode(text) AS bytes, unnest(range(1, strlen(text) + 1)) AS place FROM documents)
), earliest AS (
    SELECT ahead, min(doc_id) AS first_id
    FROM windows WHERE octet_length(ahead) = 50
    GROUP BY ahead HAVING count(*) > 1
), judged AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS byte,
           count(*) FILTER (first_id < doc_id) OVER (own ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) > 0 AS removed,
           count(*) FILTER (first_id < doc_id) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) > 0 AS follows_removed
    FROM windows LEFT JOIN earliest USING (ahead)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (removed) AS n_removed,
       count(byte) FILTER (removed AND NOT follows_removed) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
