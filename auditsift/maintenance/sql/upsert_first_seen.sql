-- uses: call_facts
SELECT account, principal, sourceIPAddress, min(event_time) AS first_seen, max(event_time) AS last_seen,
  count(*) AS calls, count(DISTINCT dt) AS active_days
FROM call_facts
WHERE direct AND timed AND principal IS NOT NULL AND sourceIPAddress IS NOT NULL
GROUP BY ALL
