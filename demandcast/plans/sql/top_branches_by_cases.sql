-- The twenty segment-1 branches with the most cases.
WITH {clean_history},
b AS (SELECT state, branch_id, sum(case_count)::BIGINT AS total_cases FROM clean
      WHERE segment = 1 AND coalesce(branch_id, 0) <> 0 GROUP BY state, branch_id),
r AS (SELECT *, row_number() OVER (ORDER BY total_cases DESC, state COLLATE C, branch_id) AS position FROM b)
SELECT CAST(position AS INTEGER) AS position, state, branch_id, total_cases FROM r WHERE position <= 20
