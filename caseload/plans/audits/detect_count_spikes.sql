SELECT country, day AS reported_date, cases AS cases_count,
       (median(cases) OVER w)::DOUBLE AS baseline, (count(*) OVER w)::INT AS baseline_days
FROM daily_cases
WINDOW w AS (PARTITION BY country ORDER BY day
             RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_days >= 14 AND cases >= 50 AND cases > 4 * baseline
