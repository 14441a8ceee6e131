SELECT account, dt, eventId, eventSource, eventName FROM audit_events WHERE readOnly = 'true'
