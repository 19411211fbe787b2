SELECT u.country, u.indicator, u.date AS reported_date, u.source,
       CASE WHEN e.present THEN 'update' ELSE 'insert' END AS change_type,
       e.daily_count AS old_count, u.daily_count::BIGINT AS new_count
FROM newest_case_updates u
LEFT JOIN (SELECT *, true AS present FROM extract_figures) e
    ON (e.country, e.indicator, e.date, e.source)
       IS NOT DISTINCT FROM (u.country, u.indicator, u.date, u.source)
WHERE e.present IS NULL OR e.daily_count IS DISTINCT FROM u.daily_count
