-- MAHARASHTRA segment-1 rows of branch 0 (missing) and its three smallest positive ids.
WITH {clean_history},
rows AS (SELECT application_date, coalesce(branch_id, 0) AS branch_id, case_count
         FROM clean WHERE segment = 1 AND state = 'MAHARASHTRA'),
chosen AS (SELECT 0 AS branch_id
           UNION ALL
           SELECT branch_id FROM (SELECT DISTINCT branch_id FROM rows WHERE branch_id > 0
                                  ORDER BY branch_id LIMIT 3))
SELECT application_date, branch_id, case_count FROM rows WHERE branch_id IN (SELECT branch_id FROM chosen)
