-- uses: call_payloads
SELECT account, dt, eventId, eventSource, eventName, request['policyArn'] AS policy_arn,
  regexp_matches(policy_arn, 'AdministratorAccess|PowerUserAccess|IAMFullAccess') AS high_privilege
FROM call_payloads
WHERE service = 'iam' AND eventName IN (
  'AttachUserPolicy', 'AttachRolePolicy', 'AttachGroupPolicy', 'PutUserPolicy', 'PutRolePolicy', 'PutGroupPolicy',
  'AddUserToGroup', 'UpdateAssumeRolePolicy'
)
