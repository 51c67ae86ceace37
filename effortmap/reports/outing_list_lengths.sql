-- uses: silver_build, cell_continents
-- The outings of each continent by their number of species.
WITH lists AS (
    SELECT grid_cell, count(DISTINCT species) AS list_length, count(*) AS n
    FROM silver_build
    WHERE observer_key NOT IN ('anonymous', '') AND day IS NOT NULL
    GROUP BY observer_key, grid_cell, year, month, day
)
SELECT continent, list_length, count(*) AS outings, CAST(sum(n) AS BIGINT) AS observations,
       count(*) / sum(count(*)) OVER (PARTITION BY continent) AS share_of_outings
FROM lists JOIN cell_continents USING (grid_cell)
GROUP BY continent, list_length
