-- A day keeps its cases less the deepest dip that the days after it add up to.
WITH running AS (
    SELECT *, sum(cases) OVER (PARTITION BY country ORDER BY day) AS total FROM daily_cases
)
SELECT country, day AS reported_date, cases AS cases_count,
       greatest(cases + min(total) OVER (PARTITION BY country ORDER BY day DESC) - total, 0)::BIGINT
           AS adjusted_count
FROM running
