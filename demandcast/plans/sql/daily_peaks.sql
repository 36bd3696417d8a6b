-- Largest single row per day and segment.
WITH {clean_history}
SELECT segment, application_date, max(case_count) AS peak_count, count(*) AS rows
FROM clean GROUP BY segment, application_date
