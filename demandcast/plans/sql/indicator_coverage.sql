-- Completeness and latest value of each indicator series.
WITH sp_long AS (SELECT * FROM state_product UNPIVOT INCLUDE NULLS (raw FOR col IN (COLUMNS('^fy_')))),
li_long AS (SELECT * FROM literacy UNPIVOT INCLUDE NULLS (raw FOR col IN (COLUMNS('^rate_')))),
long AS (
    SELECT 'state_product' AS source, upper(trim(state_name)) AS state,
           make_date(CAST(regexp_extract(col, '([0-9]{4})', 1) AS INTEGER), 4, 1) AS period_start,
           CASE WHEN regexp_matches(regexp_replace(raw, '[,\s\x{00A0}]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(regexp_replace(raw, '[,\s\x{00A0}]', '', 'g') AS DOUBLE) END AS value
    FROM sp_long
    UNION ALL
    SELECT 'literacy', upper(trim(state_name)),
           make_date(CAST(regexp_extract(col, '([0-9]{4})', 1) AS INTEGER), 1, 1),
           CASE WHEN regexp_matches(regexp_replace(raw, '[\s\x{00A0}]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                THEN CAST(regexp_replace(raw, '[\s\x{00A0}]', '', 'g') AS DOUBLE) END
    FROM li_long
)
SELECT source, state, count(value) AS present, count(*) FILTER (WHERE value IS NULL) AS missing,
       max(period_start) FILTER (WHERE value IS NOT NULL) AS latest_period,
       arg_max(value, period_start) FILTER (WHERE value IS NOT NULL) AS latest_value
FROM long GROUP BY source, state
