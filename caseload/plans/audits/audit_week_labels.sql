SELECT year_week, first_date::DATE AS week_start, last_date::DATE AS week_end,
       count(*) AS row_count,
       count(*) FILTER (date < first_date::DATE OR date > last_date::DATE) AS outside_rows,
       count(*) FILTER (date IS NOT NULL AND year_week IS DISTINCT FROM strftime(date, '%G-W%V'))
           AS not_iso_rows
FROM hospital_admissions LEFT JOIN week_bounds ON label = year_week
GROUP BY year_week, first_date, last_date
