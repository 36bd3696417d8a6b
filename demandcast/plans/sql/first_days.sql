-- The first ten days of each segment's daily series.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
),
r AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY application_date) AS position FROM daily)
SELECT segment, CAST(position AS INTEGER) AS position, application_date, case_count FROM r WHERE position <= 10
