-- The daily series with observed daily weather means.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
),
w AS (SELECT application_date, avg(temperatures) AS temperatures, avg(precipitation) AS precipitation
      FROM weather_daily GROUP BY application_date)
SELECT d.application_date, d.segment, d.case_count, w.temperatures, w.precipitation
FROM daily d LEFT JOIN w ON w.application_date = d.application_date
