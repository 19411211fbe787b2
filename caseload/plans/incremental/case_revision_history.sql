WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM case_updates)
    WINDOW w AS (PARTITION BY country, indicator, date, source ORDER BY created_date, update_id)
    QUALIFY row_number() OVER w = 1 OR lag(daily_count) OVER w IS DISTINCT FROM daily_count
)
SELECT update_id, country, indicator, date AS reported_date, source, daily_count,
       (row_number() OVER w)::INT AS version_no, created_date AS valid_from,
       lead(created_date) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY country, indicator, date, source ORDER BY created_date, update_id)
