WITH days AS (
    SELECT country, source, day, max(try_cast(replace(population, ',', '') AS BIGINT)) AS people
    FROM dated_case_reports
    WHERE country IS NOT NULL AND source IS NOT NULL AND day IS NOT NULL
      AND regexp_full_match(population, '[0-9]{1,12}|[0-9]{1,3}(,[0-9]{3}){1,3}')
    GROUP BY country, source, day
    HAVING people > 0
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY country, source ORDER BY day)
            - row_number() OVER (PARTITION BY country, source, people ORDER BY day) AS run
    FROM days
)
SELECT country, source, (row_number() OVER w)::INT AS period_no, people AS population,
       lag(people) OVER w AS previous_population,
       min(day) AS first_date, max(day) AS last_date, count(*) AS reported_days
FROM runs
GROUP BY country, source, people, run
WINDOW w AS (PARTITION BY country, source ORDER BY min(day))
