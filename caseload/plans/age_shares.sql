SELECT code, band, max(share) AS share
FROM population_cells
WHERE band IN ('PC_Y0_14', 'PC_Y15_24', 'PC_Y25_49', 'PC_Y50_64', 'PC_Y65_79', 'PC_Y80_MAX')
  AND code IS NOT NULL AND share IS NOT NULL
GROUP BY code, band
