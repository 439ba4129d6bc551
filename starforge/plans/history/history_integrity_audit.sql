WITH coverage AS (
    SELECT uk_release_id, count(*) FILTER (versions > 1) AS overlap_days,
           max(day) - min(day) + 1 - count(*) AS gap_days
    FROM (SELECT uk_release_id, day, count(*) AS versions FROM ${version_days} GROUP BY ALL)
    GROUP BY ALL
),
flags AS (
    SELECT uk_release_id, count(*) FILTER (is_current_uda) AS current_rows,
           count(*) FILTER (is_current_uda <> (valid_to_uda IS NULL)) AS flag_conflicts,
           count(*) FILTER (valid_to_uda < valid_from_uda) AS empty_intervals
    FROM release_history
    GROUP BY ALL
)
SELECT flags.*, coalesce(overlap_days, 0) AS overlap_days, coalesce(gap_days, 0) AS gap_days
FROM flags LEFT JOIN coverage USING (uk_release_id)
WHERE current_rows <> 1 OR flag_conflicts > 0 OR empty_intervals > 0
   OR overlap_days > 0 OR gap_days > 0
