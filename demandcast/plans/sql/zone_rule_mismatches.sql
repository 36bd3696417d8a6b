-- Clean rows whose recorded zone disagrees with the zone rules.
WITH {clean_history},
{repairs},
ruled AS (
    SELECT c.state, c.segment, c.zone AS given_zone,
           (SELECT z.zone FROM zone_rules z
            WHERE z.state = c.state AND (z.segment IS NULL OR z.segment = c.segment)
            ORDER BY z.segment NULLS LAST LIMIT 1) AS rule_zone
    FROM clean c
)
SELECT state, segment, given_zone, rule_zone, count(*) AS rows
FROM ruled WHERE rule_zone IS NOT NULL AND (given_zone IS NULL OR given_zone <> rule_zone)
GROUP BY ALL
