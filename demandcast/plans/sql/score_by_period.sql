-- MAPE per score period and segment, and combined per period.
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
periods AS (
    SELECT h.id, h.application_date, h.segment,
           CASE WHEN h.application_date < s.start + INTERVAL 1 MONTH THEN 'public' ELSE 'private' END AS period
    FROM horizon h JOIN (SELECT segment, min(application_date) AS start FROM horizon GROUP BY segment) s
      ON s.segment = h.segment
),
scored AS (
    SELECT pr.period, m.segment, 100 * avg(abs(a - p) / a) FILTER (WHERE a IS NOT NULL AND a <> 0 AND p IS NOT NULL) AS mape,
       count(*) FILTER (WHERE a IS NOT NULL AND a <> 0 AND p IS NOT NULL) AS scored_rows
    FROM matched m JOIN periods pr ON pr.application_date = m.application_date AND pr.segment = m.segment
    GROUP BY ALL
),
per AS (
    SELECT p.period, s.segment, mape, coalesce(scored_rows, 0) AS scored_rows
    FROM (VALUES ('public'), ('private')) p(period) CROSS JOIN (SELECT DISTINCT segment FROM horizon) s
    LEFT JOIN scored ON scored.period = p.period AND scored.segment = s.segment
)
SELECT period, segment, mape, scored_rows FROM per
UNION ALL
SELECT period, NULL, CASE WHEN count(*) FILTER (WHERE mape IS NULL) = 0 THEN avg(mape) END, sum(scored_rows)
FROM per GROUP BY period
