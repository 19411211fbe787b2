WITH reported AS (
    SELECT country, source, date, sum(value) AS beds
    FROM hospital_admissions
    WHERE indicator = 'Daily hospital occupancy' AND isfinite(value)
      AND country IS NOT NULL AND source IS NOT NULL AND date IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT country, source,
           unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM reported
    GROUP BY country, source
)
SELECT s.country, s.source, s.day AS reported_date, r.beds AS hospital_occupancy_count,
       (s.day - r.date)::INT AS days_stale
FROM spans s
ASOF JOIN reported r ON r.country = s.country AND r.source = s.source AND s.day >= r.date
