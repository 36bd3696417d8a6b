-- Zone rules, surrogate branch ids and the repaired history; needs clean_history.
zone_rules(state, segment, zone) AS (VALUES
    ('DELHI', NULL, 'NORTH'), ('HARYANA', NULL, 'NORTH'), ('PUNJAB', NULL, 'NORTH'),
    ('UTTAR PRADESH', NULL, 'NORTH'), ('UTTARAKHAND', NULL, 'NORTH'),
    ('ASSAM', NULL, 'EAST'), ('BIHAR', NULL, 'EAST'), ('JHARKHAND', NULL, 'EAST'),
    ('TRIPURA', NULL, 'EAST'), ('WEST BENGAL', NULL, 'EAST'),
    ('ANDHRA PRADESH', NULL, 'SOUTH'), ('KARNATAKA', NULL, 'SOUTH'), ('KERALA', NULL, 'SOUTH'),
    ('TAMIL NADU', NULL, 'SOUTH'), ('TELANGANA', NULL, 'SOUTH'), ('ORISSA', 2, 'SOUTH'),
    ('GUJARAT', NULL, 'WEST'), ('MAHARASHTRA', NULL, 'WEST'),
    ('CHHATTISGARH', NULL, 'CENTRAL'), ('MADHYA PRADESH', NULL, 'CENTRAL')
),
surrogates(state, branch_id) AS (VALUES
    ('ASSAM', 256), ('BIHAR', 218), ('CHHATTISGARH', 86), ('GUJARAT', 275),
    ('HARYANA', 276), ('JHARKHAND', 106), ('KARNATAKA', 122), ('KERALA', 83),
    ('MADHYA PRADESH', 148), ('MAHARASHTRA', 252), ('ORISSA', 166), ('PUNJAB', 274),
    ('TAMIL NADU', 272), ('TRIPURA', 252), ('UTTAR PRADESH', 273), ('WEST BENGAL', 44)
),
repaired AS (
    SELECT c.application_date, c.segment,
           CASE WHEN coalesce(c.branch_id, 0) = 0 THEN CAST(coalesce(s.branch_id, 0) AS BIGINT)
                ELSE c.branch_id END AS branch_id,
           c.state,
           coalesce((SELECT z.zone FROM zone_rules z
                     WHERE z.state = c.state AND (z.segment IS NULL OR z.segment = c.segment)
                     ORDER BY z.segment NULLS LAST LIMIT 1), c.zone) AS zone,
           c.case_count, c.received_at
    FROM clean c LEFT JOIN surrogates s ON s.state = c.state
)
