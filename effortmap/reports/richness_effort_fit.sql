-- uses: bias_metrics
-- A straight line per continent through the logarithms of effort and richness.
SELECT grid_cell, continent, total_observations AS observations, unique_species,
       CASE WHEN count(*) OVER peers >= 3 AND min(x) OVER peers < max(x) OVER peers
            THEN covar_pop(x, y) OVER peers / var_pop(x) OVER peers END AS slope,
       exp(avg(y) OVER peers + slope * (x - avg(x) OVER peers)) AS expected_species,
       unique_species / expected_species AS richness_ratio
FROM (SELECT *, ln(total_observations) AS x, ln(unique_species) AS y FROM bias_metrics)
WINDOW peers AS (PARTITION BY continent)
