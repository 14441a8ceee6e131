-- uses: call_facts
SELECT account, dt, principal, count(DISTINCT eventName) AS distinct_apis, count(DISTINCT eventSource)
  AS distinct_services
FROM call_facts
GROUP BY ALL
