-- uses: direct_reads
WITH reads AS (
  SELECT DISTINCT [account, principal, sourceIPAddress] AS caller, event_time, bucket_start, eventName
  FROM direct_reads WHERE kept AND timed
), breadths AS (
  SELECT now.caller, now.event_time, count(DISTINCT past.eventName) AS breadth,
    count(DISTINCT past.eventName) FILTER (past.bucket_start = now.bucket_start) AS in_bucket
  FROM reads AS now
  JOIN reads AS past ON past.caller IS NOT DISTINCT FROM now.caller
    AND past.event_time > now.event_time - INTERVAL 300 SECOND AND past.event_time <= now.event_time
  GROUP BY ALL
)
SELECT caller[1] AS account, caller[2] AS principal, caller[3] AS sourceIPAddress, event_time::DATE AS event_date,
  first(event_time ORDER BY breadth DESC, event_time) AS peak_time, max(breadth) AS peak_apis,
  max(in_bucket) AS aligned_apis
FROM breadths
GROUP BY ALL
HAVING peak_apis >= 3
