-- Per-row count statistics per segment and state.
WITH {clean_history}
SELECT segment, state, count(*) AS rows, avg(case_count) AS mean, min(case_count) AS min_count,
       max(case_count) AS max_count, stddev_samp(case_count) AS stddev
FROM clean GROUP BY segment, state
