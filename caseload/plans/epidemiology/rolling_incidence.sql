SELECT country, day AS reported_date, cases_7_day, reported_days, previous_7_day,
       CASE WHEN previous_7_day > 0 THEN cases_7_day / previous_7_day END AS growth_ratio,
       cases_7_day::DOUBLE * 100000 / population AS incidence_per_100k
FROM (
    SELECT d.country, d.day,
           sum(e.cases) FILTER (d.day - e.day < 7)::BIGINT AS cases_7_day,
           count(*) FILTER (d.day - e.day < 7)::INT AS reported_days,
           sum(e.cases) FILTER (d.day - e.day >= 7)::BIGINT AS previous_7_day
    FROM daily_cases d
    JOIN daily_cases e ON e.country = d.country AND e.day BETWEEN d.day - 13 AND d.day
    GROUP BY d.country, d.day
)
LEFT JOIN country_attributes USING (country)
