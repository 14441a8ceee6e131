-- uses: rated_grants
SELECT account, dt, actor, target, grant_time, created_time FROM rated_grants
