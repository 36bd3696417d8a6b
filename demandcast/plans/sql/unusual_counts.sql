-- Counts more than eight times the usual spread away from the same unit's nearby counts on that weekday.
WITH {clean_history},
units AS (SELECT * FROM clean WHERE segment <> 1 OR coalesce(branch_id, 0) <> 0),
near AS (
    SELECT a.application_date, a.segment, a.state, a.branch_id, a.case_count, list(b.case_count) AS others
    FROM units a JOIN units b
      ON b.segment = a.segment AND b.state = a.state AND b.branch_id IS NOT DISTINCT FROM a.branch_id
     AND b.application_date <> a.application_date
     AND (b.application_date - a.application_date) % 7 = 0 AND abs(b.application_date - a.application_date) <= 56
    GROUP BY ALL
),
usual AS (SELECT *, CAST(list_aggregate(others, 'median') AS DOUBLE) AS usual_count FROM near WHERE len(others) >= 5),
spreads AS (
    SELECT *, greatest(1.0, sqrt(usual_count), list_aggregate([abs(x - usual_count) FOR x IN others], 'median')) AS spread
    FROM usual
)
SELECT application_date, segment, state, branch_id, case_count, CAST(len(others) AS BIGINT) AS neighbours, usual_count, spread
FROM spreads WHERE abs(case_count - usual_count) > 8 * spread
