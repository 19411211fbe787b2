SELECT nullif(string_split(indic_de_geo_time, ',')[2], '') AS code,
       string_split(indic_de_geo_time, ',')[1] AS band, heading[2:]::INT AS year,
       try_cast(regexp_extract(cell, '^\s*(-?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS share
FROM population_by_age UNPIVOT (cell FOR heading IN (COLUMNS('^y[0-9]+$')))
WHERE band IN ('PC_Y0_14', 'PC_Y15_24', 'PC_Y25_49', 'PC_Y50_64', 'PC_Y65_79', 'PC_Y80_MAX')
  AND code IS NOT NULL AND share IS NOT NULL
