-- uses: silver_build, cell_continents
-- Observations, species and observers per month and continent.
SELECT year, month, continent, count(*) AS observations,
       count(DISTINCT species) AS species_richness,
       count(DISTINCT observer_key) AS active_observers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY year, month) AS pct_of_month
FROM silver_build JOIN cell_continents USING (grid_cell)
GROUP BY year, month, continent
