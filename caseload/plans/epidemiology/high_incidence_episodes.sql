WITH high AS (
    SELECT *,
           week_start - 7 IS DISTINCT FROM
               lag(week_start) OVER (PARTITION BY country ORDER BY week_start) AS opens
    FROM weekly_incidence
    WHERE cases_count * 1000 >= population
)
SELECT country, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*)::INT AS week_count, sum(w.cases_count)::BIGINT AS cases_count,
       first(week_start ORDER BY w.cases_count DESC, week_start) AS peak_week
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY country ORDER BY week_start) AS run FROM high) w
GROUP BY country, run
