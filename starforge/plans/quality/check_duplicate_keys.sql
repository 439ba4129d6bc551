WITH surplus (target_table_name, key_list, actual_1) AS (
    SELECT 'release_snapshots', '[''uk_release_id'', ''snapshot_date'']',
           count(*) - count(DISTINCT row(uk_release_id, snapshot_date))
    FROM release_snapshots
    UNION ALL
    SELECT 'release_history', '[''imdb_id_ref'', ''valid_to_uda'']',
           count(*) - count(DISTINCT row(imdb_id_ref, valid_to_uda))
    FROM release_history
    UNION ALL
    SELECT 'actor_keys', '[''sk_actor'']', count(*) - count(DISTINCT row(sk_actor)) FROM actor_keys
    UNION ALL
    SELECT 'orders', '[''o_orderkey'']', count(*) - count(DISTINCT row(o_orderkey)) FROM orders
    UNION ALL
    SELECT 'lineitem', '[''l_orderkey'', ''l_linenumber'']',
           count(*) - count(DISTINCT row(l_orderkey, l_linenumber))
    FROM lineitem
)
SELECT target_table_name, 'N/A' AS source_table_name, 'Duplicate Key Check' AS check_name,
       if(actual_1 = 0, 'PASS', 'FAIL') AS check_status, actual_1, NULL::BIGINT AS actual_2,
       0::BIGINT AS threshold,
       if(actual_1 = 0, 'Unique keys confirmed', format('Found {} duplicate keys', actual_1))
           || ' on ' || key_list AS log_message
FROM surplus
