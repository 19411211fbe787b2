SELECT c.country, l.country_code_2_digit, l.country_code_3_digit, c.population,
       c.cases_count, c.deaths_count, c.date AS reported_date, c.source
FROM (
    SELECT country, population, source, date,
           sum(daily_count) FILTER (indicator = 'confirmed cases')::BIGINT AS cases_count,
           sum(daily_count) FILTER (indicator = 'deaths')::BIGINT AS deaths_count
    FROM cases_deaths
    WHERE continent = 'Europe' AND country_code IS NOT NULL
    GROUP BY country, country_code, population, source, date
) c
LEFT JOIN country_lookup l ON l.country = c.country
