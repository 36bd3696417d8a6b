-- Team names equal up to case and white space.
WITH k AS (
    SELECT team_id, lower(regexp_replace(regexp_replace(team_name, '[\s\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), '^ | $', '', 'g'))
               AS name_key
    FROM teams
)
SELECT name_key, count(*) AS teams, list(team_id ORDER BY team_id) AS team_ids
FROM k GROUP BY name_key HAVING count(*) >= 2
