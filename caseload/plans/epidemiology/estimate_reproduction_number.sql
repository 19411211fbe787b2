WITH incidence AS (
    SELECT country, day, greatest(cases, 0) AS cases, min(day) OVER (PARTITION BY country) AS start
    FROM daily_cases
), pressure AS (
    SELECT country, day + k::INT AS day, sum(cases * (5 - abs(k - 5))) AS weighted
    FROM incidence, range(1, 10) AS delays (k)
    GROUP BY ALL
), weeks AS (
    SELECT country, day AS reported_date,
           (SELECT sum(cases) FROM incidence i
            WHERE i.country = d.country AND i.day BETWEEN d.day - 6 AND d.day)::BIGINT
               AS cases_7_day,
           (SELECT coalesce(sum(weighted), 0) / 25 FROM pressure p
            WHERE p.country = d.country AND p.day BETWEEN d.day - 6 AND d.day) AS pressure_7_day
    FROM incidence d
    WHERE day - start >= 15
)
SELECT *, cases_7_day / nullif(pressure_7_day, 0) AS reproduction_number FROM weeks
