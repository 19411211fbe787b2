SELECT country, date_trunc('week', day)::DATE AS week_start, population,
       sum(cases)::BIGINT AS cases_count
FROM daily_cases JOIN country_attributes USING (country)
WHERE population IS NOT NULL
GROUP BY ALL
