SELECT code AS country_code, year, count(DISTINCT band)::INT AS band_count,
       count(*) AS share_count, round(sum(share), 6) AS share_total,
       CASE WHEN share_count > band_count THEN 'repeated_bands'
            WHEN band_count < 6 THEN 'missing_bands'
            WHEN abs(share_total - 100) > 1 THEN 'bad_total' END AS problem
FROM band_cells
GROUP BY code, year
HAVING problem IS NOT NULL
