SELECT today.country, today.source, today.day AS reported_date, today.value AS occupancy,
       earlier.value AS previous_occupancy
FROM standing_occupancy today
JOIN standing_occupancy earlier
    ON earlier.country = today.country AND earlier.source = today.source
   AND earlier.day = today.day - 7
WHERE isfinite(today.value) AND isfinite(earlier.value)
  AND earlier.value >= 10 AND today.value >= 1.25 * earlier.value
