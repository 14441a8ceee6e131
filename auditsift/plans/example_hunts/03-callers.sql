-- How many calls each principal made.
SELECT account, coalesce(userIdentity.userName, userIdentity.arn) AS principal, count(*) AS calls
FROM audit_log
WHERE dt = '__DT__'
GROUP BY ALL;
