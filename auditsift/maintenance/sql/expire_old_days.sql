-- uses: call_facts, day_span
SELECT dt, coalesce(day <= latest_day - 30, false) AS expired, count(*) AS rows_before,
  count(*) FILTER (day IS NULL OR day > latest_day - 30) AS rows_after
FROM call_facts, day_span
GROUP BY ALL
