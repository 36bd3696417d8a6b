-- Raw rows failing validation, with the first failing check.
SELECT application_date, segment, branch_id, state, zone, case_count, received_at, reason
FROM (
    SELECT *, CASE
        WHEN application_date IS NULL
             OR NOT regexp_matches(trim(application_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
             OR try_strptime(trim(application_date), '%Y-%m-%d') IS NULL THEN 'bad_date'
        WHEN segment IS NULL OR segment NOT IN (1, 2) THEN 'bad_segment'
        WHEN case_count IS NULL OR case_count < 0 THEN 'bad_count'
        WHEN state IS NULL OR trim(state) = '' THEN 'bad_state'
    END AS reason
    FROM applications
) WHERE reason IS NOT NULL
