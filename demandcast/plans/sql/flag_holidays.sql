-- The daily series with holiday flags.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
),
national AS (SELECT DISTINCT holiday_date FROM holidays WHERE region IS NULL),
regional AS (SELECT DISTINCT holiday_date FROM holidays WHERE upper(trim(region)) IN ('AS', 'CG', 'KA', 'GJ', 'BR', 'RJ', 'OD', 'TN', 'AP', 'WB', 'KL', 'HR', 'MH', 'MP', 'UP', 'UK', 'TN')),
regional_only AS (SELECT holiday_date FROM regional EXCEPT SELECT holiday_date FROM national),
flagged AS (
    SELECT d.*, CASE WHEN n.holiday_date IS NULL THEN 0 ELSE 1 END AS is_national_holiday,
           CASE WHEN r.holiday_date IS NULL THEN 0 ELSE 1 END AS is_regional_holiday
    FROM daily d
    LEFT JOIN national n ON n.holiday_date = d.application_date
    LEFT JOIN regional_only r ON r.holiday_date = d.application_date
)
SELECT * FROM flagged
