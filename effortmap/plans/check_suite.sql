-- uses: check_results
-- The violations of each data check on the sound models.
SELECT * EXCLUDE (inflated) FROM check_results WHERE NOT inflated
