-- uses: grant_calls, user_creations
SELECT account, actor, target, created_time, event_time AS grant_time,
  (epoch_us(event_time) - epoch_us(created_time)) // 1000000 AS seconds_after_creation,
  eventName, policy_arn, sourceIPAddress
FROM grant_calls JOIN user_creations USING (account, actor, target)
WHERE event_time >= created_time AND seconds_after_creation <= 300
