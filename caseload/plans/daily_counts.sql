SELECT country, day,
       sum(daily_count) FILTER (indicator = 'confirmed cases')::BIGINT AS cases,
       sum(daily_count) FILTER (indicator = 'deaths')::BIGINT AS deaths
FROM dated_case_reports
WHERE indicator IN ('confirmed cases', 'deaths') AND day IS NOT NULL
  AND country IS NOT NULL AND country_code IS NOT NULL AND daily_count IS NOT NULL
GROUP BY country, day
