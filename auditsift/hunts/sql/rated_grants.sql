-- Each grant with each earlier creation of its target, rated.
-- uses: grant_calls, user_creations
SELECT given.account, given.dt, event_time AS grant_time, eventName, given.actor, given.target, policy_arn,
  sourceIPAddress, created_time,
  (epoch_us(event_time) - epoch_us(created_time)) // 1000000 AS seconds_after_creation,
  CASE WHEN contains(policy_arn, 'AdministratorAccess') THEN 'HIGH - admin policy'
       WHEN contains(policy_arn, 'PowerUserAccess') THEN 'HIGH - power user'
       WHEN contains(policy_arn, 'IAMFullAccess') THEN 'HIGH - IAM control'
       WHEN seconds_after_creation <= 300 THEN 'MEDIUM - escalated within 5m of creation'
       ELSE 'LOW - review' END AS assessment,
  given.principal
FROM grant_calls given
LEFT JOIN user_creations made
  ON given.account = made.account AND given.dt = made.dt AND given.actor = made.actor
  AND given.target = made.target AND created_time <= event_time
