-- Reporting span and activity per segment-1 branch.
WITH {clean_history},
d AS (SELECT state, branch_id, application_date, sum(case_count) AS cases, max(case_count) AS peak
      FROM clean WHERE segment = 1 AND coalesce(branch_id, 0) <> 0
      GROUP BY state, branch_id, application_date)
SELECT state, branch_id, min(application_date) AS first_date, max(application_date) AS last_date,
       count(*)::INTEGER AS active_days,
       (max(application_date) - min(application_date) + 1)::INTEGER AS span_days,
       ((max(application_date) - min(application_date) + 1) - count(*))::INTEGER AS missing_days,
       sum(cases)::BIGINT AS total_cases,
       (count(*) FILTER (WHERE peak = 0))::INTEGER AS zero_days
FROM d GROUP BY state, branch_id
