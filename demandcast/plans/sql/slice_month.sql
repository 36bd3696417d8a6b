-- Daily-series rows of October 2018.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
)
SELECT * FROM daily WHERE application_date >= DATE '2018-10-01' AND application_date < DATE '2018-11-01'
