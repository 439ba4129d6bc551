WITH words AS (
    SELECT doc_id, unnest(own) AS word, generate_subscripts(own, 1) AS place, len(own) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS own FROM documents)
), windows AS (
    SELECT *, CASE WHEN place + 34 <= size THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS phrase
    FROM words
), repeated AS (
    SELECT phrase, true AS repeats FROM windows GROUP BY phrase HAVING count(phrase) > 1
), judged AS (
    SELECT doc_id, place, word, count(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) > 0 AS removed
    FROM windows LEFT JOIN repeated USING (phrase)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
