SELECT *
FROM case_updates
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, indicator, date, source ORDER BY created_date DESC, update_id DESC)
