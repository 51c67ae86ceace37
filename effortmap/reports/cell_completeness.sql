-- uses: silver_build
-- Chao1 and sample coverage per cell.
SELECT grid_cell, CAST(sum(k) AS BIGINT) AS observations, count(*) AS unique_species,
       count(*) FILTER (k = 1) AS singletons, count(*) FILTER (k = 2) AS doubletons,
       unique_species + singletons * (singletons - 1) / (2 * (doubletons + 1)) AS estimated_species,
       unique_species / estimated_species AS completeness,
       (observations - singletons) / observations AS sample_coverage
FROM (SELECT grid_cell, count(*) AS k FROM silver_build GROUP BY grid_cell, species)
GROUP BY grid_cell
