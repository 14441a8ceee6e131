-- The discovery hunt's groups before its threshold.
-- uses: direct_reads
SELECT account, dt, bucket_start, principal, sourceIPAddress, count(*) AS call_count,
  count(DISTINCT eventName) AS distinct_apis, count(DISTINCT eventSource) AS distinct_services,
  string_agg(DISTINCT eventName, ', ' ORDER BY eventName) AS apis_called
FROM direct_reads
WHERE kept
GROUP BY ALL
