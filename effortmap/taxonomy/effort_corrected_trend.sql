-- uses: silver_build
-- The share of the visits to a species' range on which it was recorded, per decade.
WITH visits AS (
    SELECT grid_cell, CAST(year // 10 * 10 AS BIGINT) AS decade, list(species) AS recorded
    FROM silver_build
    GROUP BY observer_key, grid_cell, year, month, day
)
SELECT species, decade, count(*) AS range_visits,
       count(*) FILTER (list_contains(recorded, species)) AS species_visits,
       species_visits / range_visits AS reporting_rate
FROM (SELECT DISTINCT species, grid_cell FROM silver_build) JOIN visits USING (grid_cell)
GROUP BY species, decade
