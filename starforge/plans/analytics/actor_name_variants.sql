-- Two names are one edit apart if their common start and common end leave one code point of the
-- longer uncovered. Unless they are short, they then share their first or their last three.
WITH names AS (
    SELECT actor_name, lower(actor_name) AS form, count(*) AS films
    FROM ${film_actors}
    GROUP BY ALL
),
blocked AS (
    SELECT *, unnest(['<' || left(form, 3), '>' || right(form, 3), if(length(form) < 9, '', NULL)])
        AS block
    FROM names
),
pairs AS (
    SELECT DISTINCT a.actor_name AS name_a, b.actor_name AS name_b, a.films AS films_a,
           b.films AS films_b, a.form AS x, b.form AS y,
           greatest(length(a.form), length(b.form)) AS longest
    FROM blocked AS a JOIN blocked AS b USING (block)
    WHERE a.actor_name < b.actor_name AND abs(length(a.form) - length(b.form)) <= 1
)
SELECT name_a, name_b, (x <> y)::INTEGER AS distance, films_a, films_b,
       if(films_b > films_a, name_b, name_a) AS preferred
FROM pairs
WHERE list_bool_or([
    left(x, n) = left(y, n) AND right(x, longest - 1 - n) = right(y, longest - 1 - n)
    FOR n IN range(longest)
])
