-- The public leaderboard.
WITH {scored_submissions}
SELECT rank, team_id, team_name, submission_id, public_score, submissions FROM board
