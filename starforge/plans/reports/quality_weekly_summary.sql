SELECT check_status, count(*) AS count
FROM ${quality_weekly_detail}
WHERE check_status IS NOT NULL
GROUP BY ALL
