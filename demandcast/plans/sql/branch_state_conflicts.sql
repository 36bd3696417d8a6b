-- Repaired segment-1 branch ids seen in two or more states.
WITH {clean_history},
{repairs},
p AS (SELECT branch_id, state, count(*) AS n FROM repaired WHERE segment = 1 AND branch_id <> 0
      GROUP BY branch_id, state)
SELECT branch_id, list(state ORDER BY state COLLATE C) AS states, sum(n)::BIGINT AS rows
FROM p GROUP BY branch_id HAVING count(*) >= 2
