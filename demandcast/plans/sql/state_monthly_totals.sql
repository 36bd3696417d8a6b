-- Monthly totals, reporting days and real branches per state and segment.
WITH {clean_history}
SELECT state, segment, CAST(date_trunc('month', application_date) AS DATE) AS month,
       sum(case_count)::BIGINT AS case_count, count(DISTINCT application_date) AS days,
       count(DISTINCT CASE WHEN coalesce(branch_id, 0) <> 0 THEN branch_id END) AS branches
FROM clean GROUP BY ALL
