SELECT country, isodow(day)::INT AS weekday, count(*) AS day_count,
       CASE WHEN sum(week_cases) > 0 THEN 7 * sum(cases) / sum(week_cases) END AS weekday_factor
FROM (
    SELECT d.country, d.day, d.cases, sum(e.cases) AS week_cases
    FROM daily_cases d
    JOIN daily_cases e ON e.country = d.country AND e.day BETWEEN d.day - 3 AND d.day + 3
    GROUP BY ALL
    HAVING count(*) = 7
)
GROUP BY country, weekday
