-- uses: direct_reads
SELECT account, bucket_start, principal, sourceIPAddress, count(*) AS call_count,
  count(DISTINCT eventName) AS distinct_apis, count(DISTINCT eventSource) AS distinct_services,
  string_agg(DISTINCT eventName, ', ' ORDER BY eventName) AS apis_called,
  CASE WHEN distinct_apis >= 8 AND distinct_services >= 4 THEN 'HIGH - broad enumeration'
       WHEN distinct_apis >= 5 THEN 'MEDIUM - multi-service recon'
       ELSE 'LOW' END AS assessment
FROM direct_reads
WHERE kept AND timed
GROUP BY account, bucket_start, principal, sourceIPAddress
HAVING distinct_apis >= 3
