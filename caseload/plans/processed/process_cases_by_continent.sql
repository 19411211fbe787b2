SELECT continent,
       count(DISTINCT (country, country_code, population, source, date)) AS row_count,
       count(DISTINCT country) AS country_count,
       sum(daily_count) FILTER (indicator = 'confirmed cases')::BIGINT AS cases_count,
       sum(daily_count) FILTER (indicator = 'deaths')::BIGINT AS deaths_count
FROM cases_deaths
WHERE continent IN ('Africa', 'America', 'Asia', 'Europe', 'Oceania') AND country_code IS NOT NULL
GROUP BY continent
