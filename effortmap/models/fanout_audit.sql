-- uses: silver_build, dim_geography_as_coded, dim_species_as_coded
-- Each cell's true count beside its count after joining both dimensions with repeated keys.
SELECT grid_cell,
       count(DISTINCT occurrence_id) AS true_observations,
       count(DISTINCT (g.country, g.state_province)) AS geography_rows,
       count(*) AS inflated_observations,
       inflated_observations / true_observations AS inflation
FROM silver_build
JOIN dim_geography_as_coded AS g USING (grid_cell)
JOIN dim_species_as_coded USING (species)
GROUP BY grid_cell
