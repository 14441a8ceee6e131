-- Direct logins, session requests and credential errors, with whether the noise list keeps them.
-- uses: call_payloads
SELECT *, eventName NOT IN ('GetAccountColor', 'GetAccountInformation', 'DescribeEventAggregates') AS kept
FROM call_payloads
WHERE direct AND (
  eventName IN ('ConsoleLogin', 'AssumeRole', 'GetSessionToken', 'GetFederationToken', 'SwitchRole')
  OR errorCode IN ('AccessDenied', 'UnauthorizedOperation', 'InvalidClientTokenId', 'SignatureDoesNotMatch')
)
