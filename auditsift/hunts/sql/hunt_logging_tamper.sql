-- uses: rated_trail_changes
SELECT * EXCLUDE (principal) FROM rated_trail_changes
