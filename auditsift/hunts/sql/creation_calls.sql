-- Calls that create a principal or a credential.
-- uses: call_payloads
SELECT * FROM call_payloads
WHERE service = 'iam' AND strictly_direct
  AND eventName IN ('CreateUser', 'CreateRole', 'CreateLoginProfile', 'CreateAccessKey', 'CreateServiceLinkedRole')
