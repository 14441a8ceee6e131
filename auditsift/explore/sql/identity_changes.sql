-- uses: call_facts
SELECT account, dt, eventId, eventSource, eventName
FROM call_facts
WHERE service = 'iam' AND eventName IN (
  'CreateUser', 'CreateRole', 'CreateLoginProfile', 'CreateAccessKey', 'CreateServiceLinkedRole',
  'AttachUserPolicy', 'AttachRolePolicy', 'AttachGroupPolicy', 'PutUserPolicy', 'PutRolePolicy', 'PutGroupPolicy',
  'AddUserToGroup', 'UpdateAssumeRolePolicy'
)
