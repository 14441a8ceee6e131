-- Fails on purpose: there is no such column.
SELECT no_such_column
FROM audit_log
WHERE dt = '__DT__';
