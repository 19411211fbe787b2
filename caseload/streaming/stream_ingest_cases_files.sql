SELECT file_id, count(*) FILTER (accepted) AS accepted_lines,
       count(*) FILTER (NOT accepted) AS rejected_lines,
       min(day) FILTER (accepted) AS first_date, max(day) FILTER (accepted) AS last_date
FROM (
    SELECT *,
           country IS NOT NULL AND indicator IS NOT NULL
               AND day IS NOT NULL AND daily_count IS NOT NULL AS accepted
    FROM typed_case_lines
)
GROUP BY file_id
