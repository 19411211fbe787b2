SELECT CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent'
            ELSE 'world' END AS level,
       continent, country, coalesce(month, 'all') AS report_month,
       sum(daily_count) FILTER (indicator = 'confirmed cases')::BIGINT AS cases_count,
       sum(daily_count) FILTER (indicator = 'deaths')::BIGINT AS deaths_count
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM dated_case_reports)
WHERE indicator IN ('confirmed cases', 'deaths') AND day IS NOT NULL
  AND country IS NOT NULL AND country_code IS NOT NULL AND daily_count IS NOT NULL
GROUP BY ROLLUP (continent, country), ROLLUP (month)
HAVING count(*) > 0
