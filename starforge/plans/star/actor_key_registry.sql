WITH newcomers AS (
    SELECT actor_name, min(snapshot_date) AS added_on
    FROM (
        SELECT snapshot_date, unnest(${names_in_list}) AS actor_name
        FROM (SELECT snapshot_date, cast_members AS name_list FROM release_snapshots)
    )
    ANTI JOIN actor_keys USING (actor_name)
    GROUP BY ALL
)
SELECT actor_name, sk_actor, NULL::DATE AS added_on FROM actor_keys
UNION ALL
SELECT actor_name,
       (SELECT coalesce(max(sk_actor), 0) FROM actor_keys)
           + row_number() OVER (ORDER BY added_on, actor_name),
       added_on
FROM newcomers
