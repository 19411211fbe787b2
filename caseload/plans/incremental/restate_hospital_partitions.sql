WITH winners AS (
    SELECT *
    FROM hospital_updates
    WHERE date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, indicator, date, source ORDER BY created_date DESC, update_id DESC)
), fates AS (
    SELECT h.date, h.indicator, h.value,
           CASE WHEN w.update_id IS NULL THEN 'kept' ELSE 'removed' END AS fate
    FROM hospital_admissions h
    LEFT JOIN winners w
        ON (h.country, h.indicator, h.date, h.source)
           IS NOT DISTINCT FROM (w.country, w.indicator, w.date, w.source)
    UNION ALL
    SELECT date, indicator, value, 'written' FROM winners
)
SELECT coalesce(strftime(date, '%Y-%m'), 'unknown') AS report_month, indicator,
       count(*) FILTER (fate <> 'removed') AS row_count,
       count(*) FILTER (fate = 'removed') AS removed_rows,
       count(*) FILTER (fate = 'written') AS written_rows,
       sum(value) FILTER (fate <> 'removed') AS value_total
FROM fates
GROUP BY ALL
