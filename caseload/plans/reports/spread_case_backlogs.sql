WITH reports AS (
    SELECT country, source, day, sum(daily_count)::BIGINT AS cases
    FROM dated_case_reports
    WHERE indicator = 'confirmed cases' AND day IS NOT NULL
      AND country IS NOT NULL AND country_code IS NOT NULL AND daily_count IS NOT NULL
    GROUP BY country, source, day
), levels AS (
    SELECT *,
           sum(cases) OVER (w RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
               / least(day - min(day) OVER w + 1, 7) AS level
    FROM reports
    WINDOW w AS (PARTITION BY country, source ORDER BY day)
), lumps AS (
    SELECT *, day - lag(day) OVER w AS since,
           if(cases > greatest(lag(level) OVER w, 0) * (since + 1) / 2, since, 1) AS covered
    FROM levels
    WINDOW w AS (PARTITION BY country, source ORDER BY day)
)
SELECT country, day - back::INT AS reported_date,
       sum(cases) FILTER (back = 0)::BIGINT AS cases_count,
       sum((cases + covered - 1 - back) // covered)::BIGINT AS spread_count
FROM (SELECT *, unnest(range(covered)) AS back FROM lumps)
GROUP BY country, reported_date
