-- The rows of all six hunts in their shared form.
-- uses: pack_hunts, creation_calls, rated_grants, rated_trail_changes, hunt_discovery_burst, hunt_auth_anomalies, rated_bucket_changes
SELECT account, dt, hunt, technique, event_time, eventName, principal, sourceIPAddress, assessment,
  if(assessment IS NULL, 'INFO', split_part(assessment, ' ', 1)) AS severity
FROM (
  SELECT 'hunt_account_creation' AS hunt, account, dt, event_time, eventName, principal, sourceIPAddress,
    NULL AS assessment
  FROM creation_calls
  UNION ALL
  SELECT 'hunt_privilege_escalation', account, dt, grant_time, eventName, principal, sourceIPAddress, assessment
  FROM rated_grants
  UNION ALL
  SELECT 'hunt_logging_tamper', account, dt, event_time, eventName, principal, sourceIPAddress, assessment
  FROM rated_trail_changes
  UNION ALL
  SELECT 'hunt_discovery_burst', account, dt, bucket_start, NULL, principal, sourceIPAddress, assessment
  FROM hunt_discovery_burst
  UNION ALL
  SELECT 'hunt_auth_anomalies', account, dt, event_time, eventName, principal, sourceIPAddress, assessment
  FROM hunt_auth_anomalies
  UNION ALL
  SELECT 'hunt_bucket_weakening', account, dt, event_time, eventName, principal, sourceIPAddress, assessment
  FROM rated_bucket_changes
)
JOIN pack_hunts USING (hunt)
