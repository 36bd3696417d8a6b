-- Submissions checked and scored, and the public board over them.
periods AS (
    SELECT h.id, h.application_date, h.segment,
           CASE WHEN h.application_date < s.start + INTERVAL 1 MONTH THEN 'public' ELSE 'private' END AS period
    FROM horizon h JOIN (SELECT segment, min(application_date) AS start FROM horizon GROUP BY segment) s
      ON s.segment = h.segment
),
acts AS (SELECT DISTINCT application_date, segment, case_count FROM actuals),
dim AS (SELECT p.id, p.segment, p.period, a.case_count AS actual
        FROM periods p LEFT JOIN acts a ON a.application_date = p.application_date AND a.segment = p.segment),
per_id AS (
    SELECT submission_id, id, count(*) AS n,
           count(*) FILTER (WHERE case_count IS NULL OR isnan(case_count) OR isinf(case_count)) AS bad,
           any_value(case_count) AS value
    FROM forecast_rows GROUP BY submission_id, id
),
checks AS (
    SELECT i.submission_id, sum(i.n) AS rows,
           bool_or(d.id IS NULL) AS unknown, bool_or(d.id IS NOT NULL AND i.n > 1) AS dup,
           count(d.id) AS ids, sum(i.bad) AS bad
    FROM per_id i LEFT JOIN dim d ON d.id = i.id GROUP BY i.submission_id
),
status AS (
    SELECT s.submission_id, s.team_id, s.submitted_at, coalesce(c.rows, 0)::BIGINT AS rows,
           CASE WHEN c.submission_id IS NULL THEN 'empty'
                WHEN c.unknown THEN 'unknown_id'
                WHEN c.dup THEN 'duplicate_id'
                WHEN c.ids < (SELECT count(*) FROM horizon) THEN 'missing_id'
                WHEN c.bad > 0 THEN 'bad_value'
                ELSE 'valid' END AS status
    FROM submissions s LEFT JOIN checks c ON c.submission_id = s.submission_id
),
cells AS (
    SELECT st.submission_id, d.period, d.segment,
           100 * avg(abs(d.actual - i.value) / d.actual)
               FILTER (WHERE d.actual IS NOT NULL AND d.actual <> 0) AS mape
    FROM status st JOIN per_id i ON i.submission_id = st.submission_id
    JOIN dim d ON d.id = i.id
    WHERE st.status = 'valid'
    GROUP BY ALL
),
overall AS (
    SELECT st.submission_id, d.segment,
           100 * avg(abs(d.actual - i.value) / d.actual)
               FILTER (WHERE d.actual IS NOT NULL AND d.actual <> 0) AS mape
    FROM status st JOIN per_id i ON i.submission_id = st.submission_id
    JOIN dim d ON d.id = i.id
    WHERE st.status = 'valid'
    GROUP BY ALL
),
scores AS (
    SELECT st.submission_id, st.team_id, st.submitted_at,
           ((SELECT mape FROM cells c WHERE c.submission_id = st.submission_id AND c.period = 'public' AND c.segment = 1)
          + (SELECT mape FROM cells c WHERE c.submission_id = st.submission_id AND c.period = 'public' AND c.segment = 2)) / 2
               AS public_score,
           ((SELECT mape FROM cells c WHERE c.submission_id = st.submission_id AND c.period = 'private' AND c.segment = 1)
          + (SELECT mape FROM cells c WHERE c.submission_id = st.submission_id AND c.period = 'private' AND c.segment = 2)) / 2
               AS private_score,
           ((SELECT mape FROM overall o WHERE o.submission_id = st.submission_id AND o.segment = 1)
          + (SELECT mape FROM overall o WHERE o.submission_id = st.submission_id AND o.segment = 2)) / 2
               AS overall_score
    FROM status st WHERE st.status = 'valid'
),
eligible AS (
    SELECT * FROM scores
    WHERE submitted_at <= TIMESTAMPTZ '2020-01-19 23:59:59+00' AND public_score IS NOT NULL
      AND team_id IN (SELECT team_id FROM teams)
),
best AS (
    SELECT *, count(*) OVER (PARTITION BY team_id) AS submissions,
           row_number() OVER (PARTITION BY team_id ORDER BY public_score, submitted_at, submission_id) AS r
    FROM eligible
),
board AS (
    SELECT CAST(row_number() OVER (ORDER BY b.public_score, b.submitted_at, b.team_id) AS INTEGER) AS rank,
           b.team_id, t.team_name, b.submission_id, b.public_score, b.submissions, b.submitted_at
    FROM best b JOIN (SELECT DISTINCT ON (team_id) team_id, team_name FROM teams) t ON t.team_id = b.team_id
    WHERE b.r = 1
)
