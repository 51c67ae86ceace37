-- uses: silver_build
-- The cells, and the species in cells, that only one publisher knows of.
WITH published AS (
    SELECT coalesce(institution_code, 'UNKNOWN') AS publisher, grid_cell, species,
           count(DISTINCT publisher) OVER (PARTITION BY grid_cell) AS in_cell,
           count(DISTINCT publisher) OVER (PARTITION BY grid_cell, species) AS of_presence
    FROM silver_build
)
SELECT publisher AS institution_code, count(*) AS observations,
       count(DISTINCT grid_cell) AS grid_cells,
       count(DISTINCT grid_cell) FILTER (in_cell = 1) AS sole_cells,
       count(DISTINCT (grid_cell, species)) AS presences,
       count(DISTINCT (grid_cell, species)) FILTER (of_presence = 1) AS sole_presences
FROM published
GROUP BY publisher
