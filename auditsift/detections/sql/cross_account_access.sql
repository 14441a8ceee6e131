-- uses: call_payloads
SELECT userIdentity.accountId AS caller_account, request['roleArn'] AS role_arn,
  split_part(request['roleArn'], ':', 5) AS role_account,
  count(DISTINCT sharedEventID) + count(*) FILTER (sharedEventID IS NULL) AS calls,
  count(DISTINCT sharedEventID) FILTER (NOT successful)
    + count(*) FILTER (sharedEventID IS NULL AND NOT successful) AS failed_calls,
  min(event_time) AS first_time, max(event_time) AS last_time, org_accounts.account IS NULL AS outside
FROM call_payloads LEFT JOIN org_accounts ON org_accounts.account = userIdentity.accountId
WHERE api = 'sts:AssumeRole' AND caller_account <> '' AND role_account <> '' AND caller_account <> role_account
GROUP BY ALL
