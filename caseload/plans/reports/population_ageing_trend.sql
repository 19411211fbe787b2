SELECT code AS country_code, min(year) AS first_year, max(year) AS last_year,
       arg_min(elderly, year) AS first_share, arg_max(elderly, year) AS last_share,
       CASE WHEN count(*) > 1 THEN regr_slope(elderly, year) END AS points_per_year
FROM (
    SELECT code, year,
           max(share) FILTER (band = 'PC_Y65_79') + max(share) FILTER (band = 'PC_Y80_MAX')
               AS elderly
    FROM band_cells
    GROUP BY code, year
)
WHERE elderly IS NOT NULL
GROUP BY code
