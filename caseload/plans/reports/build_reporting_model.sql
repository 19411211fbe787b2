SELECT dataset, coalesce(a.lookup_country, a.group_name, f.country) AS country, indicator,
       d.year_month, count(*) AS row_count, count(DISTINCT source) AS source_count,
       sum(figure) FILTER (isfinite(figure)) AS total
FROM (
    SELECT 'cases_deaths' AS dataset, country, indicator, source, date,
           daily_count::DOUBLE AS figure
    FROM cases_deaths
    UNION ALL
    SELECT 'hospital_admissions', country, indicator, source, date::VARCHAR, value
    FROM hospital_admissions
) f
LEFT JOIN resolve_country_aliases a ON a.country = f.country
LEFT JOIN dim_date d ON d.date = f.date
GROUP BY ALL
