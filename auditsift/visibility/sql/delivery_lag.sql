-- uses: call_facts
SELECT region, coalesce(service = 'iam', false) AS is_iam, count(*) AS event_count, median(lag_seconds) AS median_lag_s,
  max(lag_seconds) AS max_lag_s, count(*) FILTER (lag_seconds > 900) AS over_15_min,
  count(*) FILTER (lag_seconds > 1200) AS over_20_min
FROM call_facts
WHERE timed
GROUP BY ALL
