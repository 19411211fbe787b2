SELECT created_date::DATE AS load_day, continent, count(*) AS update_count,
       count(*) - count(daily_count) AS null_count,
       count(*) FILTER (daily_count < 0) AS negative_count, max(created_date) AS last_created_date
FROM (SELECT DISTINCT * FROM case_updates)
GROUP BY ALL
