-- Status of every uploaded forecast file.
WITH {scored_submissions}
SELECT submission_id, team_id, rows, status FROM status
