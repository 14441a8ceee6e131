-- uses: call_facts
SELECT account, dt, principal, coalesce(string_agg(DISTINCT eventName, ', ' ORDER BY eventName), '') AS apis_called
FROM call_facts
GROUP BY ALL
