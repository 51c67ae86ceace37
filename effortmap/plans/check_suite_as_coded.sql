-- uses: check_results
-- The violations of each data check on the models whose dimensions repeat their keys.
SELECT * EXCLUDE (inflated) FROM check_results WHERE inflated
