-- uses: auth_calls
SELECT account, dt, event_time, eventName, principal, userIdentity.type AS principal_type, sourceIPAddress,
  errorCode, userIdentity.sessionContext.attributes.mfaAuthenticated AS mfa, console_mfa,
  min(event_time) FILTER (principal IS NOT NULL AND sourceIPAddress IS NOT NULL)
    OVER (PARTITION BY account, dt, principal, sourceIPAddress) AS ip_first_seen_today,
  CASE WHEN eventName = 'ConsoleLogin' AND NOT successful THEN 'HIGH - failed console login'
       WHEN eventName = 'ConsoleLogin' AND (console_mfa IS NULL OR console_mfa = 'No')
         THEN 'HIGH - console login without MFA'
       WHEN errorCode IN ('InvalidClientTokenId', 'SignatureDoesNotMatch') THEN 'MEDIUM - invalid credential use'
       WHEN errorCode = 'AccessDenied' THEN 'LOW - denied, may be benign'
       ELSE 'INFO' END AS assessment
FROM auth_calls
WHERE kept
