-- One profile row per raw column.
WITH t AS (SELECT * FROM applications),
n AS (SELECT count(*) AS rows FROM t),
cols AS (
    SELECT 'application_date' AS column_name, 'string' AS data_type,
           count(*) FILTER (WHERE application_date IS NULL) AS nulls,
           count(DISTINCT application_date) AS distinct_values FROM t
    UNION ALL SELECT 'segment', 'int', count(*) FILTER (WHERE segment IS NULL), count(DISTINCT segment) FROM t
    UNION ALL SELECT 'branch_id', 'bigint', count(*) FILTER (WHERE branch_id IS NULL), count(DISTINCT branch_id) FROM t
    UNION ALL SELECT 'state', 'string', count(*) FILTER (WHERE state IS NULL), count(DISTINCT state) FROM t
    UNION ALL SELECT 'zone', 'string', count(*) FILTER (WHERE zone IS NULL), count(DISTINCT zone) FROM t
    UNION ALL SELECT 'case_count', 'bigint', count(*) FILTER (WHERE case_count IS NULL), count(DISTINCT case_count) FROM t
    UNION ALL SELECT 'received_at', 'timestamp', count(*) FILTER (WHERE received_at IS NULL), count(DISTINCT received_at) FROM t
)
SELECT column_name, data_type, n.rows, 7 AS columns, nulls, n.rows - nulls AS non_null,
       CASE WHEN n.rows = 0 THEN NULL ELSE (n.rows - nulls)::DOUBLE / n.rows END AS non_null_share,
       distinct_values
FROM cols, n
