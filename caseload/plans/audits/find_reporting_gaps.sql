SELECT country, source, lag(day) OVER w + 1 AS gap_start, day - 1 AS gap_end,
       (day - lag(day) OVER w - 1)::INT AS gap_days
FROM dated_case_reports
WHERE indicator = 'confirmed cases' AND day IS NOT NULL
  AND country IS NOT NULL AND source IS NOT NULL AND daily_count IS NOT NULL
WINDOW w AS (PARTITION BY country, source ORDER BY day)
QUALIFY gap_days > 0
