-- Share of zero-count rows per segment and state.
WITH {clean_history}
SELECT segment, state, count(*) AS rows, count(*) FILTER (WHERE case_count = 0) AS zero_rows,
       (count(*) FILTER (WHERE case_count = 0))::DOUBLE / count(*) AS zero_share
FROM clean GROUP BY segment, state
