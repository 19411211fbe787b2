SELECT country, count(*) AS point_count, regr_slope(hospital, x) AS slope,
       regr_intercept(hospital, x) AS intercept,
       CASE WHEN min(hospital) < max(hospital) THEN regr_r2(hospital, x) END AS r_squared
FROM (
    SELECT country, day,
           sum(cases) OVER (PARTITION BY country ORDER BY day
                            RANGE BETWEEN INTERVAL 13 DAYS PRECEDING AND CURRENT ROW) AS x
    FROM daily_cases
)
JOIN daily_beds USING (country, day)
WHERE hospital IS NOT NULL
GROUP BY country
HAVING count(*) >= 30 AND min(x) < max(x)
