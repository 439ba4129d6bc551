WITH days AS (
    SELECT today,
           unnest(generate_series(DATE '2025-01-01', today + 730, INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT max(valid_from_uda) + 1 AS today FROM release_history)
)
SELECT d AS date_actual, strftime(d, '%Y%m%d')::INTEGER AS sk_date,
       year(d)::INTEGER AS year_actual, month(d)::INTEGER AS month_actual,
       day(d)::INTEGER AS day_actual, quarter(d)::INTEGER AS quarter_actual,
       isodow(d)::INTEGER AS day_of_week, dayname(d) AS day_name, monthname(d) AS month_name,
       monthname(d)[1:3] AS month_name_short, week(d)::INTEGER AS week_of_year,
       dayname(d) IN ('Saturday', 'Sunday') AS is_weekend,
       (d - today)::INTEGER AS day_offset, (year(d) - year(today))::INTEGER AS year_offset,
       (year_offset * 12 + month(d) - month(today))::INTEGER AS month_offset,
       day_offset = 0 AS is_current_day, month_offset = 0 AS is_current_month,
       year_offset = 0 AS is_current_year
FROM days
