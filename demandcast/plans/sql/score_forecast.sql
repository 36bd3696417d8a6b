-- Per-segment and combined MAPE with unmatched keys.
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
),
fo AS (
    SELECT coalesce(b.segment, a.segment) AS segment, CAST(b.case_count AS DOUBLE) AS p,
           CAST(a.case_count AS DOUBLE) AS a, b.id IS NOT NULL AND a.segment IS NOT NULL AS both_sides
    FROM baseline b FULL OUTER JOIN acts a ON a.application_date = b.application_date AND a.segment = b.segment
),
per AS (
    SELECT segment,
           100 * avg(abs(a - p) / a) FILTER (WHERE both_sides AND a <> 0 AND p IS NOT NULL) AS mape,
           count(*) FILTER (WHERE both_sides AND a <> 0 AND p IS NOT NULL) AS scored_rows,
           count(*) FILTER (WHERE both_sides AND a = 0) AS zero_actual_rows,
           count(*) FILTER (WHERE NOT both_sides) AS unmatched_rows
    FROM fo GROUP BY segment
)
SELECT segment, mape, scored_rows, zero_actual_rows, unmatched_rows FROM per
UNION ALL
SELECT NULL, CASE WHEN count(*) FILTER (WHERE mape IS NULL) = 0 THEN avg(mape) END,
       sum(scored_rows), sum(zero_actual_rows), sum(unmatched_rows) FROM per
