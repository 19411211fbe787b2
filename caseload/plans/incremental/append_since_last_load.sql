WITH seen AS (
    SELECT run_no, count(DISTINCT update_id) AS table_rows, max(created_date) AS high_water_mark
    FROM (VALUES (1, TIMESTAMP '2021-03-15'), (2, TIMESTAMP '2021-03-29'),
                 (3, TIMESTAMP 'infinity'))
        AS runs (run_no, run_time)
    LEFT JOIN hospital_updates ON created_date < run_time
    GROUP BY run_no
)
SELECT run_no, table_rows - lag(table_rows, 1, 0) OVER (ORDER BY run_no) AS appended_rows,
       table_rows, high_water_mark
FROM seen
