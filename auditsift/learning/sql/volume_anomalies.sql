-- uses: call_facts, day_span
WITH daily AS (
  SELECT account, day, day > latest_day - 7 AS recent, count(dt) AS calls
  FROM (
    SELECT * FROM (SELECT DISTINCT account FROM audit_events), (
      SELECT latest_day, unnest(generate_series(least(first_day, latest_day - 6), latest_day,
        INTERVAL 1 DAY))::DATE AS day
      FROM day_span
    )
  )
  LEFT JOIN call_facts USING (account, day)
  GROUP BY ALL
)
SELECT now.account, strftime(now.day, '%Y/%m/%d') AS dt, now.calls, avg(past.calls) AS expected_calls,
  (now.calls - expected_calls) / sqrt(var_pop(past.calls) + expected_calls + 1) AS deviation
FROM daily AS now
LEFT JOIN daily AS past ON past.account = now.account AND NOT past.recent AND dayofweek(past.day) = dayofweek(now.day)
WHERE now.recent
GROUP BY now.account, now.day, now.calls
