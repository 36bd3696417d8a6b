-- Public first month and private remainder of the horizon.
WITH periods AS (
    SELECT h.id, h.application_date, h.segment,
           CASE WHEN h.application_date < s.start + INTERVAL 1 MONTH THEN 'public' ELSE 'private' END AS period
    FROM horizon h JOIN (SELECT segment, min(application_date) AS start FROM horizon GROUP BY segment) s
      ON s.segment = h.segment
)
SELECT * FROM periods
