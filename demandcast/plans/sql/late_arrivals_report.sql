-- Lateness of valid rows, repeats included, per segment and month.
WITH valid AS (
    SELECT CAST(try_strptime(trim(application_date), '%Y-%m-%d') AS DATE) AS application_date,
           segment, branch_id, upper(trim(state)) AS state, upper(trim(zone)) AS zone,
           case_count, received_at
    FROM applications
    WHERE regexp_matches(trim(application_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
      AND try_strptime(trim(application_date), '%Y-%m-%d') IS NOT NULL
      AND segment IN (1, 2)
      AND case_count IS NOT NULL AND case_count >= 0
      AND state IS NOT NULL AND trim(state) <> ''
),
late AS (
    SELECT segment, CAST(date_trunc('month', application_date) AS DATE) AS month,
           CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - application_date AS INTEGER) AS lateness
    FROM valid
)
SELECT segment, month, count(*) AS rows,
       count(*) FILTER (WHERE lateness >= 2) AS late_rows,
       (count(*) FILTER (WHERE lateness >= 2))::DOUBLE / count(*) AS late_share,
       max(lateness)::INTEGER AS max_lateness_days
FROM late GROUP BY segment, month
