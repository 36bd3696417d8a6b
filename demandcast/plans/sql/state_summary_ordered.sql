-- States of each segment ranked ascending by mean per-row count.
WITH {clean_history},
s AS (SELECT segment, state, avg(case_count) AS mean, max(case_count) AS max_count
      FROM clean GROUP BY segment, state)
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY mean, state COLLATE C) AS INTEGER) AS position,
       state, mean, max_count
FROM s
