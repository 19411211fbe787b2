SELECT country, lag(created_date) OVER (PARTITION BY country ORDER BY created_date) AS silent_from,
       created_date AS resumed_at,
       (epoch_us(resumed_at) - epoch_us(silent_from)) / 3600e6 AS silent_hours
FROM (SELECT DISTINCT country, created_date FROM case_updates WHERE country IS NOT NULL)
QUALIFY silent_hours > 48
