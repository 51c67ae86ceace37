-- uses: silver_build, dim_geography, dim_date
-- Observations, species and observers per month and region of the cell.
SELECT year, month, month_name, season, continent, country, hemisphere, count(*) AS observations,
       count(DISTINCT species) AS species_richness, count(DISTINCT observer_key) AS active_observers
FROM silver_build
JOIN dim_geography USING (grid_cell, hemisphere)
JOIN dim_date USING (year, month)
GROUP BY ALL
