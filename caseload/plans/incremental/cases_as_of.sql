WITH versions AS (
    SELECT country, indicator, date, source, daily_count, created_date, update_id FROM case_updates
    UNION ALL BY NAME
    SELECT * FROM extract_figures
), standing AS (
    SELECT *
    FROM (
        SELECT *, 'now' AS seen FROM versions
        UNION ALL
        SELECT *, 'then' FROM versions
        WHERE update_id IS NULL OR created_date <= TIMESTAMP '2021-03-20'
    )
    WHERE indicator IN ('confirmed cases', 'deaths')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY seen, country, indicator, date, source
        ORDER BY created_date DESC NULLS LAST, update_id DESC)
)
SELECT country,
       sum(daily_count) FILTER (indicator <> 'deaths' AND seen = 'then')::BIGINT AS cases_then,
       sum(daily_count) FILTER (indicator <> 'deaths' AND seen = 'now')::BIGINT AS cases_now,
       sum(daily_count) FILTER (indicator = 'deaths' AND seen = 'then')::BIGINT AS deaths_then,
       sum(daily_count) FILTER (indicator = 'deaths' AND seen = 'now')::BIGINT AS deaths_now
FROM standing
GROUP BY country
