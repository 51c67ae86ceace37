-- uses: silver_build
-- Each species' months, before and after dividing by all recording within its range.
WITH months AS (
    SELECT ranges.species, month, count(*) FILTER (s.species = ranges.species) AS observations,
           count(*) AS range_observations
    FROM (SELECT DISTINCT species, grid_cell FROM silver_build) AS ranges
    JOIN silver_build AS s USING (grid_cell)
    GROUP BY ranges.species, month
)
SELECT *, observations / sum(observations) OVER whole_year AS raw_share,
       observations / range_observations / sum(observations / range_observations) OVER whole_year
           AS corrected_share
FROM months
WINDOW whole_year AS (PARTITION BY species)
