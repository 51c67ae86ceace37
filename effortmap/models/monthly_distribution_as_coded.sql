-- uses: silver_build, dim_geography_as_coded, dim_species_as_coded, dim_date
-- The monthly table over the rows that repeated dimension keys multiply.
SELECT year, month, month_name, season, continent, country, hemisphere, count(*) AS observations,
       count(DISTINCT species) AS species_richness, count(DISTINCT observer_key) AS active_observers
FROM silver_build
JOIN dim_geography_as_coded USING (grid_cell, hemisphere)
JOIN dim_species_as_coded USING (species)
JOIN dim_date USING (year, month)
GROUP BY ALL
