-- Seeded weather within monthly bounds per series date.
WITH {clean_history},
daily AS (
    SELECT application_date, segment, CAST(sum(case_count) AS BIGINT) AS case_count
    FROM clean GROUP BY application_date, segment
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
)
SELECT * FROM sim
