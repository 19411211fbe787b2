SELECT country, count(*) AS figure_count, median(delay)::DOUBLE AS median_delay_days,
       max(delay)::INT AS max_delay_days, count(*) FILTER (delay > 1) AS late_figures
FROM (
    SELECT country, min(created_date)::DATE - day AS delay
    FROM dated_case_updates
    WHERE indicator = 'confirmed cases' AND country IS NOT NULL AND day >= DATE '2021-03-01'
    GROUP BY country, source, day
)
GROUP BY country
