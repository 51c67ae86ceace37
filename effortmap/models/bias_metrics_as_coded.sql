-- uses: bias_tables
-- The bias table per cell and country, inflated by repeated dimension keys.
SELECT * EXCLUDE (inflated) FROM bias_tables WHERE inflated
