-- uses: call_facts
SELECT account, dt, eventId, eventSource, eventName, principal FROM call_facts
