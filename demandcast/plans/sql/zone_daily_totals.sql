-- Daily totals per segment and repaired zone.
WITH {clean_history},
{repairs}
SELECT application_date, segment, zone, sum(case_count)::BIGINT AS case_count, count(*) AS rows
FROM repaired GROUP BY application_date, segment, zone
