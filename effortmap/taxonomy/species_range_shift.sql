-- uses: silver_build
-- The slope of each species' latitudes on the year, plain and weighted against effort.
WITH weighted AS (
    SELECT species, year, latitude, 1 / count(*) OVER (PARTITION BY grid_cell, year) AS weight
    FROM silver_build
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), centred AS (
    SELECT *, year - sum(weight * year) OVER own / sum(weight) OVER own AS x
    FROM weighted
    WINDOW own AS (PARTITION BY species)
)
SELECT species, count(*) AS observations, count(DISTINCT year) AS years,
       10 * regr_slope(latitude, year) AS raw_shift,
       10 * sum(weight * x * latitude) / sum(weight * x * x) AS corrected_shift
FROM centred
GROUP BY species
HAVING count(DISTINCT year) >= 10
