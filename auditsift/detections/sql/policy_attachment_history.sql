-- uses: call_payloads
WITH turns AS (
  SELECT account, lower(eventName[7:-7]) AS target_kind, request[target_kind || 'Name'] AS target,
    request['policyArn'] AS policy_arn, event_time, eventName LIKE 'Attach%' AS attaches
  FROM call_payloads
  WHERE service = 'iam' AND successful AND timed
    AND regexp_full_match(eventName, '(Attach|Detach)(User|Role|Group)Policy')
    AND target IS NOT NULL AND policy_arn IS NOT NULL
  QUALIFY attaches <> lag(attaches, 1, false)
    OVER (PARTITION BY account, target_kind, target, policy_arn ORDER BY event_time, attaches DESC)
)
SELECT account, target_kind, target, policy_arn, event_time AS valid_from,
  lead(event_time) OVER (PARTITION BY account, target_kind, target, policy_arn ORDER BY event_time, attaches DESC)
    AS valid_to,
  valid_to IS NULL AS is_current,
  regexp_matches(policy_arn, 'AdministratorAccess|PowerUserAccess|IAMFullAccess') AS high_privilege
FROM turns
QUALIFY attaches
