-- uses: findings, direct_reads, auth_calls
SELECT coalesce(hunt, 'total') AS hunt, sum(untuned)::BIGINT AS untuned, sum(tuned)::BIGINT AS tuned,
  sum(untuned - tuned)::BIGINT AS removed
FROM (
  SELECT hunt, count(dt) AS tuned,
    CASE hunt
      WHEN 'hunt_auth_anomalies' THEN (SELECT count(*) FROM auth_calls)
      WHEN 'hunt_discovery_burst' THEN (SELECT count(*) FROM (
        SELECT 1 FROM direct_reads
        GROUP BY account, dt, bucket_start, principal, sourceIPAddress
        HAVING count(DISTINCT eventName) >= 3
      ))
      ELSE count(dt) END AS untuned
  FROM pack_hunts LEFT JOIN findings USING (hunt)
  GROUP BY hunt
) AS counts
GROUP BY ROLLUP (counts.hunt)
