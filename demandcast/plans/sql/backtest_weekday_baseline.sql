-- Weekday means of training rows scored on test rows.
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
),
means AS (SELECT segment, isodow(application_date) AS wd, avg(case_count) AS mean FROM split
          WHERE split = 'train' GROUP BY ALL),
t AS (SELECT s.segment, CAST(s.case_count AS DOUBLE) AS a, m.mean AS p FROM split s
      LEFT JOIN means m ON m.segment = s.segment AND m.wd = isodow(s.application_date)
      WHERE s.split = 'test')
SELECT segment, 100 * avg(abs(a - p) / a) FILTER (WHERE a IS NOT NULL AND a <> 0 AND p IS NOT NULL) AS mape,
       avg(abs(a - p)) FILTER (WHERE p IS NOT NULL) AS mae, count(*) AS test_rows
FROM t GROUP BY segment
