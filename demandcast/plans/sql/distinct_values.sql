-- Rows per distinct state and zone of the repaired history, null included.
WITH {clean_history},
{repairs}
SELECT 'state' AS column_name, state AS value, count(*) AS rows FROM repaired GROUP BY state
UNION ALL
SELECT 'zone', zone, count(*) FROM repaired GROUP BY zone
