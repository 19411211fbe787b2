SELECT dataset, country, count(*) AS row_count, count(*) / any_value(all_rows) AS row_share
FROM (SELECT *, count(*) OVER (PARTITION BY dataset) AS all_rows FROM report_countries)
ANTI JOIN country_lookup USING (country)
GROUP BY dataset, country
