-- uses: call_facts
SELECT userIdentity.type AS identity_type, eventType,
  concat_ws(',',
    if(userIdentity.principalId IS NULL, NULL, 'principalId'),
    if(userIdentity.arn IS NULL, NULL, 'arn'),
    if(userIdentity.accountId IS NULL, NULL, 'accountId'),
    if(userIdentity.invokedBy IS NULL, NULL, 'invokedBy'),
    if(userIdentity.accessKeyId IS NULL, NULL, 'accessKeyId'),
    if(userIdentity.userName IS NULL, NULL, 'userName'),
    if(userIdentity.sessionContext.attributes.mfaAuthenticated IS NULL, NULL, 'mfaAuthenticated'),
    if(userIdentity.sessionContext.sessionIssuer.arn IS NULL, NULL, 'issuerArn')
  ) AS shape,
  count(*) AS event_count, count(*) FILTER (direct) AS direct_count,
  count(*) FILTER (strictly_direct) AS strictly_direct_count, count(DISTINCT service) AS services
FROM call_facts
GROUP BY ALL
