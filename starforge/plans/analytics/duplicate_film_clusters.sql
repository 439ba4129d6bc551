WITH credits AS (
    SELECT imdb_id_ref, actor_name,
           regexp_replace(lower(movie_title), '[^\pL\pN]', '', 'g') AS plain_title
    FROM ${film_actors}
),
links AS (
    SELECT DISTINCT one.imdb_id_ref AS a, other.imdb_id_ref AS b
    FROM credits AS one JOIN credits AS other USING (plain_title, actor_name)
    WHERE plain_title <> '' AND one.imdb_id_ref <> other.imdb_id_ref
)
SELECT node AS imdb_id_ref, label AS canonical_id,
       count(*) OVER (PARTITION BY label) AS cluster_size
FROM ${least_connected_node}
