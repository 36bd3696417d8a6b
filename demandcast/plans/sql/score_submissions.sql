-- Scores of every valid submission.
WITH {scored_submissions}
SELECT * FROM scores
