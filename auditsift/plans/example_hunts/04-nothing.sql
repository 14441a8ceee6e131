-- Finds nothing, and still leaves a report with a header.
SELECT eventId
FROM audit_log
WHERE dt = '__DT__' AND false;
