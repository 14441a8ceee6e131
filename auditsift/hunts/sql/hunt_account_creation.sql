-- uses: creation_calls
SELECT account, dt, eventTime, eventName, actor, userIdentity.arn AS actor_arn,
  request['userName'] AS target_user, request['roleName'] AS target_role, sourceIPAddress, errorCode
FROM creation_calls
