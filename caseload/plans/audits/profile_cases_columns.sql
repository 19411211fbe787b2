WITH cells AS (
    SELECT *
    FROM (SELECT * EXCLUDE (daily_count) FROM cases_deaths)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), text_columns AS (
    SELECT unnest(['country', 'country_code', 'continent', 'population', 'indicator', 'date',
                   'rate_14_day', 'source']) AS column_name
)
SELECT column_name, 'string' AS data_type, count(cells.column_name) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count, min(v) AS min_value, max(v) AS max_value,
       max(length(v))::INT AS max_length
FROM text_columns LEFT JOIN cells USING (column_name)
GROUP BY column_name
UNION ALL
SELECT 'daily_count', 'int', count(*) - count(daily_count), count(DISTINCT daily_count),
       min(daily_count)::VARCHAR, max(daily_count)::VARCHAR, max(length(daily_count::VARCHAR))::INT
FROM cases_deaths
