WITH summed AS (
    SELECT *,
           coalesce(sum(daily_count) OVER (
               PARTITION BY country, source ORDER BY day
               RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW), 0)::BIGINT AS count_14_day
    FROM (SELECT DISTINCT * FROM dated_case_reports)
    WHERE indicator = 'confirmed cases'
      AND country IS NOT NULL AND source IS NOT NULL AND day IS NOT NULL
)
SELECT country, source, day AS reported_date, count_14_day,
       try_cast(rate_14_day AS DOUBLE) AS published_rate,
       count_14_day::DOUBLE * 100000 / nullif(try_cast(population AS BIGINT), 0) AS computed_rate
FROM summed
WHERE regexp_full_match(population, '[0-9]{1,12}')
  AND regexp_full_match(rate_14_day, '-?[0-9]+(\.[0-9]+)?')
  AND abs(published_rate - computed_rate) > 0.01
