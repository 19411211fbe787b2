SELECT country, population, source, indicator, daily_count,
       (sum(daily_count) FILTER (indicator = 'confirmed cases') OVER w)::BIGINT AS cases_count,
       (sum(daily_count) FILTER (indicator = 'deaths') OVER w)::BIGINT AS deaths_count
FROM cases_deaths
WHERE country_code = 'GBR' AND date = '2020-10-25' AND continent = 'Europe'
WINDOW w AS (PARTITION BY country, population, source)
