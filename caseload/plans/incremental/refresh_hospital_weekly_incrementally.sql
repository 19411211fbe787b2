WITH standing AS (
    SELECT *
    FROM (
        SELECT country, year_week, source, indicator, value, created_date, update_id
        FROM hospital_updates
        UNION ALL
        SELECT country, year_week, source, indicator, sum(value), NULL, NULL
        FROM hospital_admissions
        GROUP BY country, year_week, source, indicator
    )
    WHERE indicator IN ('Weekly new hospital admissions per 100k',
                        'Weekly new ICU admissions per 100k')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, year_week, source, indicator
        ORDER BY created_date DESC NULLS LAST, update_id DESC)
)
SELECT country, year_week AS reported_year_week, source, first_date AS reported_week_start_date,
       max(value) FILTER (indicator = 'Weekly new hospital admissions per 100k')
           AS new_hospital_occupancy_count,
       max(value) FILTER (indicator = 'Weekly new ICU admissions per 100k')
           AS new_ICU_occupancy_count,
       max(created_date) AS created_date
FROM standing JOIN week_bounds ON label = year_week
GROUP BY ALL
