-- Valid submissions that share 90% of their values with another team's earlier one.
WITH {scored_submissions},
uploads AS (
    SELECT s.submission_id, s.team_id, s.submitted_at FROM submissions s
    JOIN status USING (submission_id) WHERE status.status = 'valid'
),
predicted AS (SELECT u.*, f.id, f.case_count FROM uploads u JOIN forecast_rows f USING (submission_id)),
pairs AS (
    SELECT a.submission_id, a.team_id, a.submitted_at, b.submission_id AS source_submission_id,
           b.team_id AS source_team_id, b.submitted_at AS source_at, count(*) AS equal_ids
    FROM predicted a JOIN predicted b ON a.id = b.id AND a.case_count = b.case_count AND a.team_id <> b.team_id
        AND (b.submitted_at, b.submission_id) < (a.submitted_at, a.submission_id)
    GROUP BY ALL
)
SELECT submission_id, team_id, submitted_at, source_submission_id, source_team_id, equal_ids,
       equal_ids / (SELECT count(*) FROM horizon) AS equal_share
FROM pairs WHERE equal_ids * 10 >= 9 * (SELECT count(*) FROM horizon)
QUALIFY row_number() OVER (PARTITION BY submission_id
                           ORDER BY equal_ids DESC, source_at, source_submission_id) = 1
