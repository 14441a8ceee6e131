-- uses: discovery_buckets, day_span
WITH dated AS (
  SELECT *, day > latest_day - 7 AS judged
  FROM discovery_buckets JOIN (SELECT DISTINCT dt, day FROM call_facts) USING (dt), day_span
  WHERE principal IS NOT NULL AND bucket_start IS NOT NULL
), baselines AS (
  SELECT account, principal, count(*) AS buckets,
    list(distinct_apis ORDER BY distinct_apis)[(99 * count(*) + 99) // 100] AS baseline_p99
  FROM dated WHERE NOT judged GROUP BY account, principal
)
SELECT account, dt, bucket_start, principal, sourceIPAddress, distinct_apis, coalesce(buckets, 0) AS baseline_buckets,
  baseline_p99, greatest(3, baseline_p99 + 1) AS threshold
FROM dated LEFT JOIN baselines USING (account, principal)
WHERE judged AND distinct_apis >= threshold
