WITH RECURSIVE beds AS (
    SELECT country, day, hospital FROM daily_beds WHERE hospital IS NOT NULL
), steps AS (
    SELECT country, min(day) AS day, max(day) AS last_date, arg_min(hospital, day) AS level,
           0::DOUBLE AS trend
    FROM beds
    GROUP BY country
    UNION ALL
    SELECT s.country, s.day + 1, s.last_date,
           s.level + s.trend + coalesce(0.3 * (b.hospital - (s.level + s.trend)), 0),
           s.trend + coalesce(0.03 * (b.hospital - (s.level + s.trend)), 0)
    FROM steps s LEFT JOIN beds b ON b.country = s.country AND b.day = s.day + 1
    WHERE s.day < s.last_date
)
SELECT country, last_date, level, trend, greatest(level + 7 * trend, 0) AS forecast_7_day
FROM steps
WHERE day = last_date
