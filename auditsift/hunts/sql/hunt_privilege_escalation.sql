-- uses: rated_grants
SELECT * EXCLUDE (principal) FROM rated_grants
