-- Calls that grant a privilege.
-- uses: call_payloads
SELECT *, coalesce(request['userName'], request['roleName'], request['groupName']) AS target,
  request['policyArn'] AS policy_arn
FROM call_payloads
WHERE service = 'iam' AND strictly_direct
  AND eventName IN (
    'AttachUserPolicy', 'AttachRolePolicy', 'AttachGroupPolicy', 'PutUserPolicy', 'PutRolePolicy', 'PutGroupPolicy',
    'AddUserToGroup', 'UpdateAssumeRolePolicy'
  )
