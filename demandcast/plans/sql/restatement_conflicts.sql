-- Unit-days restated with a different count: first and final versions.
WITH valid AS (
    SELECT CAST(try_strptime(trim(application_date), '%Y-%m-%d') AS DATE) AS application_date,
           segment, branch_id, upper(trim(state)) AS state, upper(trim(zone)) AS zone,
           case_count, received_at
    FROM applications
    WHERE regexp_matches(trim(application_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
      AND try_strptime(trim(application_date), '%Y-%m-%d') IS NOT NULL
      AND segment IN (1, 2)
      AND case_count IS NOT NULL AND case_count >= 0
      AND state IS NOT NULL AND trim(state) <> ''
),
units AS (SELECT DISTINCT * FROM valid WHERE segment = 2 OR coalesce(branch_id, 0) <> 0),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY application_date, segment, state, branch_id
                                 ORDER BY received_at, case_count) AS r_first,
              row_number() OVER (PARTITION BY application_date, segment, state, branch_id
                                 ORDER BY received_at DESC, case_count DESC) AS r_final
    FROM units
),
summary AS (
    SELECT application_date, segment, state, branch_id, count(*) AS versions,
           min(case_count) AS lo, max(case_count) AS hi,
           max(CASE WHEN r_first = 1 THEN case_count END) AS first_count,
           max(CASE WHEN r_first = 1 THEN received_at END) AS first_received_at,
           max(CASE WHEN r_final = 1 THEN case_count END) AS final_count,
           max(CASE WHEN r_final = 1 THEN received_at END) AS final_received_at
    FROM firsts GROUP BY application_date, segment, state, branch_id
)
SELECT application_date, segment, state, branch_id, versions, first_count, first_received_at,
       final_count, final_received_at
FROM summary WHERE lo <> hi
