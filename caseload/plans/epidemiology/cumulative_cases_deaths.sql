SELECT country, day AS reported_date, cases AS cases_count, deaths AS deaths_count,
       coalesce(sum(cases) OVER w, 0)::BIGINT AS total_cases,
       coalesce(sum(deaths) OVER w, 0)::BIGINT AS total_deaths
FROM daily_counts
WINDOW w AS (PARTITION BY country ORDER BY day)
