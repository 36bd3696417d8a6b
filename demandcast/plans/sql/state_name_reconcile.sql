-- Indicator state names mapped onto the history's spellings.
WITH {clean_history},
names AS (
    SELECT DISTINCT 'state_product' AS source, upper(trim(state_name)) AS name FROM state_product
    UNION ALL
    SELECT DISTINCT 'literacy', upper(trim(state_name)) FROM literacy
),
mapped AS (
    SELECT source, name,
           CASE name WHEN 'ODISHA' THEN 'ORISSA' WHEN 'ANDAMAN' THEN 'ANDAMAN AND NICOBAR ISLANDS'
                ELSE name END AS canonical
    FROM names
)
SELECT source, name, canonical, canonical IN (SELECT DISTINCT state FROM clean) AS in_history FROM mapped
