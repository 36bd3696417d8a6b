-- Days present per month, per segment and for both segments together.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
)
SELECT CAST(year(application_date) AS INTEGER) AS year, CAST(month(application_date) AS INTEGER) AS month,
       segment, count(*) AS days
FROM daily GROUP BY GROUPING SETS ((1, 2, 3), (1, 2))
