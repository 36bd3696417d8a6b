-- MAE of the weekday-mean forecast per segment.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
),
means AS (SELECT segment, isodow(application_date) - 1 AS wd, avg(case_count) AS mean
          FROM daily GROUP BY ALL),
baseline AS (
    SELECT h.id, h.application_date, h.segment,
           CAST(coalesce(round_even(m.mean, 0), 0) AS BIGINT) AS case_count
    FROM horizon h LEFT JOIN means m ON m.segment = h.segment AND m.wd = isodow(h.application_date) - 1
),
acts AS (SELECT DISTINCT application_date, segment, case_count FROM actuals),
matched AS (
    SELECT b.application_date, b.segment, CAST(b.case_count AS DOUBLE) AS p, CAST(a.case_count AS DOUBLE) AS a
    FROM baseline b JOIN acts a ON a.application_date = b.application_date AND a.segment = b.segment
)
SELECT segment, avg(abs(a - p)) AS mae, count(*) AS rows FROM matched
WHERE a IS NOT NULL AND p IS NOT NULL GROUP BY segment
