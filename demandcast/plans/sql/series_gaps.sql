-- Calendar days missing inside each segment's daily series.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
),
spans AS (SELECT segment, min(application_date) AS lo, max(application_date) AS hi FROM daily GROUP BY segment),
every_day AS (SELECT segment, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS application_date
              FROM spans)
SELECT e.segment, e.application_date FROM every_day e
ANTI JOIN daily d ON d.segment = e.segment AND d.application_date = e.application_date
