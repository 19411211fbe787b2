WITH remaining AS (
    SELECT *
    FROM case_updates
    WHERE created_date < TIMESTAMP '2021-03-22' OR created_date >= TIMESTAMP '2021-03-25'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, indicator, date, source ORDER BY created_date DESC, update_id DESC)
)
SELECT w.country, w.indicator, w.date AS reported_date, w.source,
       CASE WHEN r.update_id IS NOT NULL THEN 'earlier_update'
            WHEN e.extracted THEN 'initial_row' ELSE 'deleted' END AS action,
       w.update_id AS withdrawn_update_id, w.daily_count::BIGINT AS withdrawn_count, r.update_id,
       if(r.update_id IS NOT NULL, r.daily_count, e.daily_count)::BIGINT AS daily_count
FROM newest_case_updates w
LEFT JOIN remaining r
    ON (w.country, w.indicator, w.date, w.source)
       IS NOT DISTINCT FROM (r.country, r.indicator, r.date, r.source)
LEFT JOIN (SELECT *, true AS extracted FROM extract_figures) e
    ON (w.country, w.indicator, w.date, w.source)
       IS NOT DISTINCT FROM (e.country, e.indicator, e.date, e.source)
WHERE w.created_date >= TIMESTAMP '2021-03-22' AND w.created_date < TIMESTAMP '2021-03-25'
