-- uses: silver_build, cell_continents
-- Rows, species and cells per continent, with Antarctica under Other.
SELECT replace(continent, 'Antarctica', 'Other') AS continent, count(*) AS observations,
       count(DISTINCT species) AS unique_species, count(DISTINCT grid_cell) AS grid_cells
FROM silver_build JOIN cell_continents USING (grid_cell)
GROUP BY ALL
