-- uses: silver_build, dim_species
-- Observations, species and cells at each depth of the prevailing taxonomy.
SELECT depth,
       if(depth >= 1, coalesce(kingdom, 'UNKNOWN'), 'ALL') AS kingdom,
       if(depth >= 2, coalesce(taxon_class, 'UNKNOWN'), 'ALL') AS taxon_class,
       if(depth >= 3, coalesce(taxon_order, 'UNKNOWN'), 'ALL') AS taxon_order,
       if(depth >= 4, coalesce(family, 'UNKNOWN'), 'ALL') AS family,
       count(*) AS observations, count(DISTINCT species) AS unique_species,
       count(DISTINCT grid_cell) AS grid_cells, observations / unique_species AS obs_per_species
FROM (SELECT species, grid_cell, unnest([0, 1, 2, 3, 4]) AS depth FROM silver_build)
JOIN dim_species USING (species)
GROUP BY 1, 2, 3, 4, 5
