-- Observed daily weather rescaled onto [-1, 1] per column.
SELECT application_date,
       CASE WHEN temperatures IS NULL THEN NULL
            WHEN max(temperatures) OVER () = min(temperatures) OVER () THEN -1.0
            ELSE -1.0 + (temperatures - min(temperatures) OVER ()) * 2.0
                 / (max(temperatures) OVER () - min(temperatures) OVER ()) END AS temperatures,
       CASE WHEN precipitation IS NULL THEN NULL
            WHEN max(precipitation) OVER () = min(precipitation) OVER () THEN -1.0
            ELSE -1.0 + (precipitation - min(precipitation) OVER ()) * 2.0
                 / (max(precipitation) OVER () - min(precipitation) OVER ()) END AS precipitation
FROM weather_daily
