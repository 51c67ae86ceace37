-- uses: bias_tables
-- Counts, shares, ranks and category of each cell.
SELECT * EXCLUDE (inflated) FROM bias_tables WHERE NOT inflated
