-- Per-row count statistics per segment.
WITH {clean_history}
SELECT segment, count(*) AS rows, avg(case_count) AS mean, median(case_count)::DOUBLE AS median,
       min(case_count) AS min_count, max(case_count) AS max_count
FROM clean GROUP BY segment
