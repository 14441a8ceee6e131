-- uses: call_facts
SELECT account, dt, eventId, eventSource, eventName, event_time, principal FROM call_facts WHERE readOnly = 'false'
