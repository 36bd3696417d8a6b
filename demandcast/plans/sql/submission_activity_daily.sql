-- Uploads, teams, valid and late uploads per day.
WITH {scored_submissions}
SELECT CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS submissions,
       count(DISTINCT team_id) AS teams, count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE submitted_at > TIMESTAMPTZ '2020-01-19 23:59:59+00') AS after_close
FROM status GROUP BY 1
