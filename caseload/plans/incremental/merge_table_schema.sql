SELECT country, indicator, count(*) AS row_count, count(created_date) AS stamped_rows,
       sum(daily_count)::BIGINT AS total_count, max(update_id) AS last_update_id,
       max(created_date) AS last_created_date
FROM (SELECT * FROM cases_deaths UNION ALL BY NAME SELECT * FROM case_updates)
GROUP BY country, indicator
