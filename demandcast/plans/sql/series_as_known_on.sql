-- Every day's total as it stood after each arrival, computed anew from the rows received by then.
WITH {clean_history},
moments AS (SELECT DISTINCT segment, application_date, received_at AS moment FROM valid),
known AS (
    SELECT m.segment, m.application_date, m.moment, v.state, v.branch_id, v.keyed, v.case_count, v.received_at, v.zone
    FROM moments m JOIN versions v
      ON v.segment = m.segment AND v.application_date = m.application_date AND v.received_at <= m.moment
),
current AS (
    SELECT *, row_number() OVER (PARTITION BY segment, application_date, moment, state, branch_id
                                 ORDER BY received_at DESC, case_count DESC) AS version_rank
    FROM known
),
totals AS (
    SELECT segment, application_date, moment, sum(case_count) AS total
    FROM current WHERE NOT keyed OR version_rank = 1 GROUP BY ALL
),
changes AS (
    SELECT *, lag(total) OVER (PARTITION BY segment, application_date ORDER BY moment) AS before FROM totals
)
SELECT segment, application_date, moment AS known_from,
       lead(moment) OVER (PARTITION BY segment, application_date ORDER BY moment) AS known_to,
       CAST(total AS BIGINT) AS case_count
FROM changes WHERE before IS NULL OR before <> total
