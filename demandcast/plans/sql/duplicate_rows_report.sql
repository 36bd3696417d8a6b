-- Raw rows delivered more than once, exactly alike.
SELECT application_date, segment, branch_id, state, zone, case_count, received_at, count(*) AS copies
FROM applications
GROUP BY ALL
HAVING count(*) > 1
