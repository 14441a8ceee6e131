-- uses: call_payloads
WITH changes AS (
  SELECT account, request['userName'] AS user_name, request['policyArn'] AS policy_arn, eventName, event_time
  FROM call_payloads
  WHERE service = 'iam' AND successful AND timed AND user_name IS NOT NULL
), held AS (
  SELECT account, user_name, policy_arn, min(event_time) AS granted_time
  FROM changes AS given
  WHERE eventName = 'AttachUserPolicy' AND regexp_matches(policy_arn, 'AdministratorAccess|PowerUserAccess|IAMFullAccess')
    AND NOT EXISTS (
      SELECT 1 FROM changes AS ended
      WHERE ended.account = given.account AND ended.user_name = given.user_name AND ended.event_time >= given.event_time
        AND (ended.eventName = 'DeleteUser' OR ended.eventName = 'DetachUserPolicy' AND ended.policy_arn = given.policy_arn)
    )
  GROUP BY ALL
)
SELECT * FROM held
WHERE NOT EXISTS (
  SELECT 1 FROM call_payloads AS later
  WHERE later.account = held.account AND actor = user_name AND event_time >= granted_time
)
