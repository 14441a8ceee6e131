-- uses: call_facts, listed_logs
SELECT object_key,
  CASE WHEN loaded_rows IS NULL THEN 'not_loaded' WHEN size_bytes IS NULL THEN 'not_listed'
    ELSE 'rewritten' END AS status,
  size_bytes, modified_at AT TIME ZONE 'UTC' AS modified_at, coalesce(loaded_rows, 0) AS loaded_rows, delivered_at
FROM listed_logs
FULL JOIN (
  SELECT source_file AS object_key, count(*) AS loaded_rows, max(delivered) AS delivered_at FROM call_facts GROUP BY ALL
) USING (object_key)
WHERE coalesce(listed_logs.modified_at AT TIME ZONE 'UTC' > delivered_at, true)
