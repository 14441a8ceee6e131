SELECT account, dt, eventId, eventSource, eventName, userIdentity.type AS principal_type,
  userIdentity.userName AS actor, userIdentity.arn AS actor_arn, userIdentity.invokedBy AS invoked_by,
  userIdentity.sessionContext.attributes.mfaAuthenticated AS mfa
FROM audit_events
