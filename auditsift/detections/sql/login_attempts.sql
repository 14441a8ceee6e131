-- Console logins that have a time and a principal.
-- uses: call_facts
SELECT account, principal, event_time, sourceIPAddress, coalesce(errorCode, errorMessage) IS NOT NULL AS failed
FROM call_facts
WHERE eventName = 'ConsoleLogin' AND timed AND principal IS NOT NULL
