-- uses: call_payloads
SELECT account, dt, eventId, eventSource, eventName,
  coalesce(request['userName'], request['roleName'], request['groupName']) AS target
FROM call_payloads
WHERE service = 'iam'
