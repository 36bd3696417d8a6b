-- Each state's share of its segment's cases.
WITH {clean_history},
s AS (SELECT segment, state, sum(case_count)::BIGINT AS case_count FROM clean GROUP BY segment, state)
SELECT segment, state, case_count,
       case_count::DOUBLE / nullif(sum(case_count) OVER (PARTITION BY segment), 0) AS share
FROM s
