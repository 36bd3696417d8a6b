-- Mean daily total per segment and weekday.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
),
m AS (SELECT segment, CAST(isodow(application_date) - 1 AS INTEGER) AS weekday, count(*) AS days,
             avg(case_count) AS mean_cases FROM daily GROUP BY ALL),
o AS (SELECT segment, avg(case_count) AS mean FROM daily GROUP BY segment)
SELECT m.segment, m.weekday, m.days, m.mean_cases, m.mean_cases / o.mean AS share
FROM m JOIN o ON o.segment = m.segment
