-- uses: call_facts, day_span
WITH uses AS (
  SELECT account, dt, day, principal, sourceIPAddress, min(event_time) AS first_seen, count(*) AS calls
  FROM call_facts
  WHERE direct AND principal IS NOT NULL AND sourceIPAddress IS NOT NULL AND day IS NOT NULL
  GROUP BY ALL
)
SELECT now.account, now.dt, now.principal, now.sourceIPAddress, now.first_seen, now.calls,
  count(DISTINCT past.sourceIPAddress) AS known_ips, now.day >= first_day + 7 AS baseline_ready
FROM uses AS now
CROSS JOIN day_span
LEFT JOIN uses AS past ON past.account = now.account AND past.principal = now.principal
  AND past.day BETWEEN now.day - 7 AND now.day - 1
GROUP BY ALL
HAVING count(*) FILTER (past.sourceIPAddress = now.sourceIPAddress) = 0
