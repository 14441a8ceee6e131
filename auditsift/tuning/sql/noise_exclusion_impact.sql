-- uses: direct_reads, hunt_discovery_burst, auth_calls
WITH entries AS (
  SELECT 'service' AS list_kind, unnest(['cloudshell', 'health', 'notifications', 'athena', 'glue']) AS entry
  UNION ALL
  SELECT 'name', unnest([
    'SendHeartBeat', 'GetEnvironmentStatus', 'PutCredentials', 'GetAccountColor',
    'GetAccountPlanState', 'ListDomains', 'GetAccountInformation'
  ])
), lifted AS (
  SELECT list_kind, entry, count(*) FILTER (NOT kept) AS admitted, count(DISTINCT eventName) AS names
  FROM entries, direct_reads
  WHERE (NOT noisy_service OR list_kind = 'service' AND service = entry)
    AND (NOT noisy_name OR list_kind = 'name' AND eventName = entry)
  GROUP BY list_kind, entry, account, dt, bucket_start, principal, sourceIPAddress
)
SELECT 'hunt_discovery_burst' AS hunt, list_kind, entry, coalesce(sum(admitted), 0)::BIGINT AS rows_admitted,
  count(*) FILTER (names >= 3) - (SELECT count(*) FROM hunt_discovery_burst) AS findings_added
FROM entries LEFT JOIN lifted USING (list_kind, entry)
GROUP BY list_kind, entry
UNION ALL
SELECT 'hunt_auth_anomalies', 'name', entry, count(eventName), count(eventName)
FROM unnest(['GetAccountColor', 'GetAccountInformation', 'DescribeEventAggregates']) AS names(entry)
LEFT JOIN auth_calls ON eventName = entry
GROUP BY entry
