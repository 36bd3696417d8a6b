-- Branch ids seen per state before repair; null first when present.
WITH {clean_history},
ids AS (SELECT DISTINCT state, branch_id FROM clean)
SELECT state,
       list(branch_id ORDER BY branch_id NULLS FIRST) AS branch_ids,
       count(*) FILTER (WHERE coalesce(branch_id, 0) <> 0) AS n_branches,
       bool_or(coalesce(branch_id, 0) = 0) AS has_missing
FROM ids GROUP BY state
