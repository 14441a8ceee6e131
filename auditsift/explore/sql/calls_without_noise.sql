-- uses: call_facts
SELECT account, dt, eventId, eventSource, eventName
FROM call_facts
WHERE service NOT IN ('cloudshell', 'health', 'notifications', 'athena', 'glue')
  AND eventName NOT IN (
    'SendHeartBeat', 'GetEnvironmentStatus', 'PutCredentials', 'GetAccountColor',
    'GetAccountPlanState', 'ListDomains', 'GetAccountInformation'
  )
