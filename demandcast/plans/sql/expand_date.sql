-- The daily series with thirteen calendar attributes.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
)
SELECT application_date, segment, case_count,
       CAST(year(application_date) AS INTEGER) AS year, CAST(month(application_date) AS INTEGER) AS month,
       CAST(weekofyear(application_date) AS INTEGER) AS week, CAST(day(application_date) AS INTEGER) AS day,
       CAST(isodow(application_date) - 1 AS INTEGER) AS dayofweek,
       CAST(dayofyear(application_date) AS INTEGER) AS dayofyear,
       application_date = last_day(application_date) AS is_month_end,
       day(application_date) = 1 AS is_month_start,
       application_date = CAST(date_trunc('quarter', application_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)
           AS is_quarter_end,
       application_date = CAST(date_trunc('quarter', application_date) AS DATE) AS is_quarter_start,
       month(application_date) = 12 AND day(application_date) = 31 AS is_year_end,
       month(application_date) = 1 AND day(application_date) = 1 AS is_year_start,
       CAST(epoch(application_date) AS BIGINT) AS elapsed
FROM daily
