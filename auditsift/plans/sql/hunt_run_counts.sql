-- The status board without its free-text reason.
-- uses: findings, listed_logs
SELECT dt, hunt, 'SUCCEEDED' AS status,
  (SELECT count(*) FROM findings WHERE findings.dt = days.dt AND findings.hunt = pack_hunts.hunt) AS finding_count,
  (SELECT coalesce(sum(size_bytes), 0) // 1024 FROM listed_logs WHERE listed_logs.dt = days.dt)::BIGINT AS input_kb
FROM (SELECT DISTINCT dt FROM audit_events) AS days, pack_hunts
UNION ALL
SELECT DISTINCT dt, 'broken_hunt', 'FAILED', NULL, NULL FROM audit_events
