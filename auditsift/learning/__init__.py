"""Models trained on audit logs: behavioural baselines, peer groups, call sequences and case classification."""
