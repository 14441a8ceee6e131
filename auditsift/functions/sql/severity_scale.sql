-- The severities and their weights.
SELECT * FROM (VALUES ('INFO', 1), ('LOW', 2), ('MEDIUM', 3), ('HIGH', 4), ('CRITICAL', 5)) scale(severity, weight)
