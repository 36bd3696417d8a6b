-- The final leaderboard by private score.
WITH {scored_submissions},
final AS (SELECT b.*, s.private_score FROM board b JOIN scores s ON s.submission_id = b.submission_id
          WHERE s.private_score IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY private_score, submitted_at, team_id) AS INTEGER) AS rank,
       team_id, team_name, submission_id, private_score, rank AS public_rank,
       rank - CAST(row_number() OVER (ORDER BY private_score, submitted_at, team_id) AS INTEGER) AS rank_change
FROM final
