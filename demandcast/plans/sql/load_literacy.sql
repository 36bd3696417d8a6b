-- Literacy per state and census year.
WITH long AS (SELECT * FROM literacy UNPIVOT INCLUDE NULLS (raw FOR col IN (COLUMNS('^rate_')))),
cleaned AS (SELECT *, regexp_replace(raw, '[\s\x{00A0}]', '', 'g') AS txt FROM long)
SELECT upper(trim(state_name)) AS state,
       make_date(CAST(regexp_extract(col, '([0-9]{4})', 1) AS INTEGER), 1, 1) AS period_start,
       CASE WHEN regexp_matches(txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN CAST(txt AS DOUBLE) END AS value
FROM cleaned
