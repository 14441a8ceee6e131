-- The six hunts and their techniques.
SELECT * FROM (VALUES
  ('hunt_account_creation', 'T1136.003'),
  ('hunt_privilege_escalation', 'T1098'),
  ('hunt_logging_tamper', 'T1562.008'),
  ('hunt_discovery_burst', 'T1580'),
  ('hunt_auth_anomalies', 'T1078.004'),
  ('hunt_bucket_weakening', 'T1562.001')
) pack(hunt, technique)
