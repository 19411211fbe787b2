SELECT string_split(indic_de_geo_time, ',')[1] AS band,
       nullif(string_split(indic_de_geo_time, ',')[2], '') AS code,
       try_cast(regexp_extract(y2019, '^\s*(-?[0-9]+(\.[0-9]+)?)', 1) AS DOUBLE) AS share
FROM population_by_age
