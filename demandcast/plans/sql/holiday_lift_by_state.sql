-- Cases on each state's own regional holidays against its ordinary days of the same weekday.
WITH {clean_history},
totals AS (SELECT segment, state, application_date, sum(case_count) AS cases FROM clean GROUP BY ALL),
states(region, state) AS (VALUES
    ('AP', 'ANDHRA PRADESH'), ('AS', 'ASSAM'), ('BR', 'BIHAR'), ('CG', 'CHHATTISGARH'), ('DL', 'DELHI'), ('GJ', 'GUJARAT'),
    ('HR', 'HARYANA'), ('JH', 'JHARKHAND'), ('KA', 'KARNATAKA'), ('KL', 'KERALA'), ('MH', 'MAHARASHTRA'), ('MP', 'MADHYA PRADESH'),
    ('OD', 'ORISSA'), ('PB', 'PUNJAB'), ('RJ', 'RAJASTHAN'), ('TG', 'TELANGANA'), ('TN', 'TAMIL NADU'), ('TR', 'TRIPURA'),
    ('UK', 'UTTARAKHAND'), ('UP', 'UTTAR PRADESH'), ('WB', 'WEST BENGAL')),
kinds AS (
    SELECT t.*, CASE
        WHEN application_date IN (SELECT holiday_date FROM holidays WHERE region IS NULL) THEN 'national'
        WHEN EXISTS (SELECT 1 FROM holidays h JOIN states s ON s.region = upper(trim(h.region))
                     WHERE h.holiday_date = t.application_date AND s.state = t.state) THEN 'regional'
        ELSE 'ordinary' END AS kind
    FROM totals t
),
expected AS (
    SELECT segment, state, isodow(application_date) AS wd, avg(cases) AS expected
    FROM kinds WHERE kind = 'ordinary' GROUP BY ALL
),
met AS (
    SELECT k.segment, k.state, k.cases, e.expected
    FROM kinds k JOIN expected e ON e.segment = k.segment AND e.state = k.state AND e.wd = isodow(k.application_date)
    WHERE k.kind = 'regional'
)
SELECT a.segment, a.state, count(m.cases) AS regional_days, CAST(coalesce(sum(m.cases), 0) AS BIGINT) AS actual_cases,
       coalesce(sum(m.expected), 0.0) AS expected_cases,
       CASE WHEN coalesce(sum(m.expected), 0) <> 0 THEN sum(m.cases) / sum(m.expected) END AS lift
FROM (SELECT DISTINCT segment, state FROM totals) a LEFT JOIN met m ON m.segment = a.segment AND m.state = a.state
GROUP BY a.segment, a.state
