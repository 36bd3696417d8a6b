-- Rank correlation of states' yearly cases with their product and their literacy at the year's start.
WITH {clean_history},
product AS (
    SELECT 'state_product' AS indicator, upper(trim(state_name)) AS name,
           make_date(CAST(substr(period, 4, 4) AS INTEGER), 4, 1) AS period_start,
           TRY_CAST(replace(replace(value, ',', ''), ' ', '') AS DOUBLE) AS value
    FROM (UNPIVOT state_product ON COLUMNS('fy_.*') INTO NAME period VALUE value)
),
rates AS (
    SELECT 'literacy' AS indicator, upper(trim(state_name)) AS name,
           make_date(CAST(substr(period, 6, 4) AS INTEGER), 1, 1) AS period_start, TRY_CAST(trim(value) AS DOUBLE) AS value
    FROM (UNPIVOT literacy ON COLUMNS('rate_.*') INTO NAME period VALUE value)
),
named AS (
    SELECT indicator, CASE name WHEN 'ODISHA' THEN 'ORISSA' WHEN 'ANDAMAN' THEN 'ANDAMAN AND NICOBAR ISLANDS' ELSE name END AS state,
           period_start, value
    FROM (SELECT * FROM product UNION ALL SELECT * FROM rates) WHERE value IS NOT NULL
),
cases AS (
    SELECT segment, make_date(CAST(year(application_date) - (month(application_date) < 4)::INTEGER AS INTEGER), 4, 1) AS fiscal_year,
           state, sum(case_count) AS cases
    FROM clean GROUP BY ALL
),
known AS (
    SELECT c.*, n.indicator, n.value,
           row_number() OVER (PARTITION BY c.segment, c.fiscal_year, c.state, n.indicator ORDER BY n.period_start DESC, n.value DESC) AS age
    FROM cases c JOIN named n ON n.state = c.state AND n.period_start <= c.fiscal_year
),
placed AS (
    SELECT *, rank() OVER (PARTITION BY segment, fiscal_year, indicator ORDER BY cases)
              + (count(*) OVER (PARTITION BY segment, fiscal_year, indicator, cases) - 1) / 2.0 AS a,
           rank() OVER (PARTITION BY segment, fiscal_year, indicator ORDER BY value)
              + (count(*) OVER (PARTITION BY segment, fiscal_year, indicator, value) - 1) / 2.0 AS b
    FROM known WHERE age = 1
)
SELECT y.segment, y.fiscal_year, i.indicator, count(r.state) AS states,
       CASE WHEN count(r.state) >= 3 AND min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rank_correlation
FROM (SELECT DISTINCT segment, fiscal_year FROM cases) y CROSS JOIN (VALUES ('state_product'), ('literacy')) i(indicator)
LEFT JOIN placed r ON r.segment = y.segment AND r.fiscal_year = y.fiscal_year AND r.indicator = i.indicator
GROUP BY y.segment, y.fiscal_year, i.indicator
