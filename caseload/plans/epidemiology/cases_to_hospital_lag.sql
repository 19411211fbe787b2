SELECT c.country, (b.day - c.day)::INT AS lag_days, count(*) AS pair_count,
       CASE WHEN min(cases) < max(cases) AND min(hospital) < max(hospital)
            THEN corr(cases, hospital) END AS correlation
FROM daily_cases c
JOIN daily_beds b ON b.country = c.country AND b.day BETWEEN c.day AND c.day + 21
WHERE hospital IS NOT NULL
GROUP BY c.country, lag_days
HAVING count(*) >= 30
