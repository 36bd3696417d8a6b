-- The daily series with calendar parts.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
)
SELECT application_date, segment, case_count,
       CAST(year(application_date) AS INTEGER) AS year, CAST(month(application_date) AS INTEGER) AS month,
       CAST(day(application_date) AS INTEGER) AS day, CAST(quarter(application_date) AS INTEGER) AS quarter,
       CASE WHEN application_date = last_day(application_date) AND month(application_date) % 3 = 0
            THEN 1 ELSE 0 END AS quarter_end,
       CASE WHEN isodow(application_date) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM daily
