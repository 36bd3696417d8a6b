-- State-level rows with the indicators current at their date.
WITH {clean_history},
sp_long AS (SELECT * FROM state_product UNPIVOT INCLUDE NULLS (raw FOR col IN (COLUMNS('^fy_')))),
sp AS (
    SELECT upper(trim(state_name)) AS state,
           make_date(CAST(regexp_extract(col, '([0-9]{4})', 1) AS INTEGER), 4, 1) AS period_start,
           CASE WHEN regexp_matches(regexp_replace(raw, '[,\s\x{00A0}]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(regexp_replace(raw, '[,\s\x{00A0}]', '', 'g') AS DOUBLE) END AS value
    FROM sp_long
),
li_long AS (SELECT * FROM literacy UNPIVOT INCLUDE NULLS (raw FOR col IN (COLUMNS('^rate_')))),
li AS (
    SELECT upper(trim(state_name)) AS state,
           make_date(CAST(regexp_extract(col, '([0-9]{4})', 1) AS INTEGER), 1, 1) AS period_start,
           CASE WHEN regexp_matches(regexp_replace(raw, '[\s\x{00A0}]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(regexp_replace(raw, '[\s\x{00A0}]', '', 'g') AS DOUBLE) END AS value
    FROM li_long
),
canon_sp AS (SELECT CASE state WHEN 'ODISHA' THEN 'ORISSA' WHEN 'ANDAMAN' THEN 'ANDAMAN AND NICOBAR ISLANDS'
                     ELSE state END AS state, period_start, value FROM sp WHERE value IS NOT NULL),
canon_li AS (SELECT CASE state WHEN 'ODISHA' THEN 'ORISSA' WHEN 'ANDAMAN' THEN 'ANDAMAN AND NICOBAR ISLANDS'
                     ELSE state END AS state, period_start, value FROM li WHERE value IS NOT NULL),
rows AS (SELECT application_date, state, case_count FROM clean WHERE segment = 2)
SELECT r.application_date, r.state, r.case_count,
       (SELECT value FROM canon_sp s WHERE s.state = CASE r.state WHEN 'ODISHA' THEN 'ORISSA'
                 WHEN 'ANDAMAN' THEN 'ANDAMAN AND NICOBAR ISLANDS' ELSE r.state END
               AND s.period_start <= r.application_date ORDER BY s.period_start DESC LIMIT 1) AS state_product,
       (SELECT value FROM canon_li s WHERE s.state = CASE r.state WHEN 'ODISHA' THEN 'ORISSA'
                 WHEN 'ANDAMAN' THEN 'ANDAMAN AND NICOBAR ISLANDS' ELSE r.state END
               AND s.period_start <= r.application_date ORDER BY s.period_start DESC LIMIT 1) AS literacy
FROM rows r
