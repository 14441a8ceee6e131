-- uses: call_facts
SELECT account, dt, eventId, eventSource, eventName, strictly_direct FROM call_facts WHERE direct
