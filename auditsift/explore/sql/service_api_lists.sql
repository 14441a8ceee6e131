-- uses: call_facts
SELECT service, coalesce(string_agg(DISTINCT eventName, ', ' ORDER BY eventName), '') AS apis
FROM call_facts GROUP BY ALL
