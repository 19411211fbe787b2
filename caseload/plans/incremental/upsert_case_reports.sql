SELECT country, indicator, date AS reported_date, source, daily_count::BIGINT AS daily_count,
       update_id, created_date
FROM newest_case_updates
UNION ALL
SELECT e.country, e.indicator, e.date, e.source, e.daily_count, NULL, TIMESTAMP '2021-03-01'
FROM extract_figures e
ANTI JOIN case_updates u
    ON (e.country, e.indicator, e.date, e.source)
       IS NOT DISTINCT FROM (u.country, u.indicator, u.date, u.source)
