-- uses: silver_build, cell_continents
-- Each region's totals up to every year, counted afresh, and their yearly differences.
WITH placed AS (
    SELECT unnest([continent, 'World']) AS region, year, grid_cell, species
    FROM silver_build JOIN cell_continents USING (grid_cell)
), totals AS (
    SELECT region, years.year, count(*) AS observations_so_far,
           count(DISTINCT grid_cell) AS cells_so_far, count(DISTINCT species) AS species_so_far
    FROM (SELECT DISTINCT region, year FROM placed) AS years JOIN placed USING (region)
    WHERE placed.year <= years.year
    GROUP BY ALL
)
SELECT *, observations_so_far - lag(observations_so_far, 1, 0) OVER by_year AS observations,
       cells_so_far - lag(cells_so_far, 1, 0) OVER by_year AS new_cells,
       species_so_far - lag(species_so_far, 1, 0) OVER by_year AS new_species
FROM totals
WINDOW by_year AS (PARTITION BY region ORDER BY year)
