-- uses: direct_reads
WITH widths AS (SELECT unnest([1, 5, 15, 60]) AS width_minutes), buckets AS (
  SELECT width_minutes, account, dt, principal, count(DISTINCT eventName) AS names
  FROM widths, direct_reads
  WHERE kept
  GROUP BY width_minutes, account, dt, principal, sourceIPAddress, time_bucket(to_minutes(width_minutes), event_time)
)
SELECT widths.width_minutes, threshold::INTEGER AS threshold, count(names) AS finding_count,
  count(DISTINCT (account, principal)) FILTER (principal IS NOT NULL) AS principals,
  count(DISTINCT dt) AS days_with_findings
FROM widths
CROSS JOIN generate_series(1, 20) AS thresholds(threshold)
LEFT JOIN buckets ON buckets.width_minutes = widths.width_minutes AND names >= threshold
GROUP BY ALL
