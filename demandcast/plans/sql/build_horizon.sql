-- Forecast keys from each segment's bounds.
WITH days AS (
    SELECT segment, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS application_date
    FROM horizon_bounds
)
SELECT CAST(row_number() OVER (ORDER BY segment, application_date) AS INTEGER) AS id, application_date, segment
FROM days
