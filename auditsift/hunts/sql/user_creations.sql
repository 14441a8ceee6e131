-- Every attempt to create a user.
-- uses: call_payloads
SELECT account, dt, actor, principal, successful, request['userName'] AS target, event_time AS created_time
FROM call_payloads
WHERE api = 'iam:CreateUser'
