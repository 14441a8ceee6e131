-- Every call that ended in an error.
SELECT account, eventId, eventName, errorCode
FROM audit_log
WHERE dt = '__DT__' AND errorCode IS NOT NULL;
