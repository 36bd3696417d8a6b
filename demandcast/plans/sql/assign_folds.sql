-- Five contiguous folds over each segment's training rows.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
),
numbered AS (
    SELECT application_date, segment, case_count,
           CAST(row_number() OVER (PARTITION BY segment ORDER BY application_date) AS INTEGER) AS position,
           count(*) OVER (PARTITION BY segment) AS n
    FROM daily
),
split AS (
    SELECT application_date, segment, case_count, position,
           CASE WHEN position <= floor(n * CAST(0.7 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
    FROM numbered
)
SELECT application_date, segment,
       CAST(ntile(5) OVER (PARTITION BY segment ORDER BY application_date) - 1 AS INTEGER) AS fold
FROM split WHERE split = 'train'
