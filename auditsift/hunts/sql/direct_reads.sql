-- Strictly direct read-only calls, with how the discovery hunt's noise lists treat them.
-- uses: call_facts
SELECT *,
  service IN ('cloudshell', 'health', 'notifications', 'athena', 'glue') AS noisy_service,
  eventName IN (
    'SendHeartBeat', 'GetEnvironmentStatus', 'PutCredentials', 'GetAccountColor',
    'GetAccountPlanState', 'ListDomains', 'GetAccountInformation'
  ) AS noisy_name,
  coalesce(NOT noisy_service AND NOT noisy_name, false) AS kept
FROM call_facts
WHERE strictly_direct AND readOnly = 'true'
