-- uses: silver_build
-- The weights after scaling cells and then months twenty times.
WITH RECURSIVE raked AS (
    SELECT 0 AS iteration, grid_cell, month, count(*) AS observations, 1::DOUBLE AS weight,
           (SELECT count(*) / count(DISTINCT grid_cell) FROM silver_build) AS per_cell,
           (SELECT count(*) / count(DISTINCT month) FROM silver_build) AS per_month
    FROM silver_build
    GROUP BY grid_cell, month
    UNION ALL
    SELECT * REPLACE (
        iteration + 1 AS iteration,
        weight * per_month / sum(weight * observations) OVER (PARTITION BY month) AS weight)
    FROM (SELECT * REPLACE (
              weight * per_cell / sum(weight * observations) OVER (PARTITION BY grid_cell)
                  AS weight)
          FROM raked
          WHERE iteration < 20)
)
SELECT grid_cell, month, observations, weight FROM raked WHERE iteration = 20
