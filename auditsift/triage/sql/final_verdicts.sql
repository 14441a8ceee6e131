-- The latest verdict on each case.
SELECT account, principal, dt, verdict
FROM analyst_verdicts
QUALIFY row_number() OVER (PARTITION BY account, principal, dt ORDER BY decided_at DESC, verdict_id DESC) = 1
