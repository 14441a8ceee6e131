-- uses: call_facts
SELECT account, dt, principal, sourceIPAddress, min(event_time) AS first_seen FROM call_facts GROUP BY ALL
