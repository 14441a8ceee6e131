-- uses: findings
SELECT account, dt, marked.hunt, event_time, eventName, marked.principal, sourceIPAddress, severity,
  suppression_id IS NOT NULL AS suppressed, suppression_id, reason
FROM (
  SELECT *, (
    SELECT min(suppression_id) FROM suppressions AS entry
    WHERE (entry.hunt IS NULL OR entry.hunt = findings.hunt)
      AND (entry.principal IS NULL OR entry.principal = findings.principal)
      AND (source_ip IS NULL OR source_ip = sourceIPAddress)
      AND (valid_from IS NULL OR valid_from AT TIME ZONE 'UTC' <= event_time)
      AND (valid_to IS NULL OR valid_to AT TIME ZONE 'UTC' > event_time)
  ) AS suppression_id
  FROM findings
) AS marked
LEFT JOIN suppressions USING (suppression_id)
