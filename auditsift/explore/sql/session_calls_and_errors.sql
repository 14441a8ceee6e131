SELECT account, dt, eventId, eventSource, eventName, errorCode
FROM audit_events
WHERE eventName IN ('ConsoleLogin', 'AssumeRole', 'GetSessionToken', 'GetFederationToken', 'SwitchRole')
  OR errorCode IN ('AccessDenied', 'UnauthorizedOperation', 'InvalidClientTokenId', 'SignatureDoesNotMatch')
