SELECT dt, region, count(*) AS event_count, count(DISTINCT eventId) AS event_ids,
  count(DISTINCT source_file) AS source_files,
  count(userIdentity.sessionContext.sessionIssuer.arn) AS role_sessions,
  sum(coalesce(len(resources), 0))::BIGINT AS resource_entries
FROM audit_events
GROUP BY ALL
