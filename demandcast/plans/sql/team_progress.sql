-- Each team's eligible uploads with its best score so far.
WITH {scored_submissions}
SELECT team_id, submission_id, submitted_at,
       CAST(row_number() OVER w AS INTEGER) AS attempt, public_score,
       min(public_score) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far,
       coalesce(public_score < min(public_score) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE)
           AS improved
FROM eligible
WINDOW w AS (PARTITION BY team_id ORDER BY submitted_at, submission_id)
