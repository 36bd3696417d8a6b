-- Median prediction per horizon id over the teams' chosen files; 0 teams and no prediction without any.
WITH {scored_submissions},
m AS (SELECT f.id, count(*) AS teams, median(f.case_count)::DOUBLE AS median_prediction
      FROM forecast_rows f JOIN board b ON b.submission_id = f.submission_id GROUP BY f.id)
SELECT h.id, h.application_date, h.segment, coalesce(m.teams, 0) AS teams, m.median_prediction,
       CASE WHEN m.id IS NOT NULL
            THEN CAST(greatest(round_even(m.median_prediction, 0), 0) AS BIGINT) END AS case_count
FROM horizon h LEFT JOIN m ON m.id = h.id
