-- uses: call_payloads
SELECT account, dt, eventId, eventSource, eventName, console_mfa, coalesce(console_mfa, 'No') AS assumed_mfa
FROM call_payloads
WHERE eventName = 'ConsoleLogin'
