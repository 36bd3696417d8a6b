-- The modelling feature table.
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
),
ranges AS (SELECT DISTINCT name, year, month, low, high FROM weather_ranges),
days AS (SELECT DISTINCT application_date FROM daily),
sim AS (
    SELECT d.application_date,
           round_even((t.low + (t.high - t.low) * CAST('0x' || substr(md5('0|temperatures|' || strftime(application_date, '%Y-%m-%d')), 1, 8) AS UBIGINT) / 4294967296.0) * 10, 0) / 10 AS temperatures,
           round_even((p.low + (p.high - p.low) * CAST('0x' || substr(md5('0|precipitation|' || strftime(application_date, '%Y-%m-%d')), 1, 8) AS UBIGINT) / 4294967296.0) * 10, 0) / 10 AS precipitation
    FROM days d
    LEFT JOIN ranges t ON t.name = 'temperatures' AND t.year = year(d.application_date)
                      AND t.month = month(d.application_date)
    LEFT JOIN ranges p ON p.name = 'precipitation' AND p.year = year(d.application_date)
                      AND p.month = month(d.application_date)
),
features AS (
    SELECT f.application_date, f.segment, f.case_count, f.is_national_holiday, f.is_regional_holiday,
           CAST(year(f.application_date) AS INTEGER) AS year, CAST(month(f.application_date) AS INTEGER) AS month,
       CAST(day(f.application_date) AS INTEGER) AS day, CAST(quarter(f.application_date) AS INTEGER) AS quarter,
       CASE WHEN f.application_date = last_day(f.application_date) AND month(f.application_date) % 3 = 0
            THEN 1 ELSE 0 END AS quarter_end,
       CASE WHEN isodow(f.application_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
           CASE WHEN s.temperatures IS NULL THEN NULL WHEN max(s.temperatures) OVER w = min(s.temperatures) OVER w THEN -1.0 ELSE -1.0 + (s.temperatures - min(s.temperatures) OVER w) * 2.0 / (max(s.temperatures) OVER w - min(s.temperatures) OVER w) END AS temperatures,
           CASE WHEN s.precipitation IS NULL THEN NULL WHEN max(s.precipitation) OVER w = min(s.precipitation) OVER w THEN -1.0 ELSE -1.0 + (s.precipitation - min(s.precipitation) OVER w) * 2.0 / (max(s.precipitation) OVER w - min(s.precipitation) OVER w) END AS precipitation
    FROM flagged f LEFT JOIN sim s ON s.application_date = f.application_date
    WINDOW w AS (PARTITION BY f.segment)
)
SELECT * FROM features
