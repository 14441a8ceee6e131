-- uses: pack_hunts, rated_grants, rated_trail_changes, hunt_auth_anomalies
SELECT account, dt, hunt, technique, event_time, eventName, principal, sourceIPAddress, assessment,
  split_part(assessment, ' ', 1) AS severity, related_time
FROM (
  SELECT *, 'hunt_privilege_escalation' AS hunt, grant_time AS event_time, created_time AS related_time
  FROM rated_grants
  UNION ALL BY NAME
  SELECT *, 'hunt_logging_tamper' AS hunt, next_trail_event_time AS related_time FROM rated_trail_changes
  UNION ALL BY NAME
  SELECT *, 'hunt_auth_anomalies' AS hunt, ip_first_seen_today AS related_time FROM hunt_auth_anomalies
)
JOIN pack_hunts USING (hunt)
