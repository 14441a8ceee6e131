-- uses: grant_calls, user_creations
SELECT given.account, request['userName'] AS target, event_time AS grant_time, eventName, given.principal AS granted_by,
  policy_arn, created_time, latest.principal AS created_by,
  (epoch_us(event_time) - epoch_us(created_time)) // 1000000 AS seconds_after_creation
FROM grant_calls AS given, LATERAL (
  SELECT created_time, made.principal FROM user_creations AS made
  WHERE made.successful AND made.account = given.account AND made.target = given.request['userName']
    AND created_time <= given.event_time
  ORDER BY created_time DESC, made.principal LIMIT 1
) AS latest
WHERE given.successful AND eventName IN ('AttachUserPolicy', 'PutUserPolicy', 'AddUserToGroup')
  AND event_time <= created_time + INTERVAL 168 HOUR
