-- uses: call_facts
SELECT account, dt, eventId, eventSource, eventName, delivered AS delivered_at, lag_seconds FROM call_facts
