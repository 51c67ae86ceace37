-- uses: silver_build, land_cells
-- Observations per area of land in every grid cell that has land.
WITH land AS (
    SELECT (floor(y / 5) * 5)::INT || '_' || (floor(x / 5) * 5)::INT AS grid_cell,
           sum(round(2 * pow(6371, 2) * radians(1) * sin(radians(0.5))
                     * cos(radians(y + 0.5))))::BIGINT
               AS land_km2
    FROM land_cells
    GROUP BY grid_cell
), counted AS (
    SELECT grid_cell, land_km2, count(occurrence_id) AS observations,
           1000 * observations / land_km2 AS obs_per_1000_km2
    FROM land LEFT JOIN silver_build USING (grid_cell)
    GROUP BY grid_cell, land_km2
)
SELECT *, observations / nullif(sum(observations) OVER (), 0) / (land_km2 / sum(land_km2) OVER ())
              AS effort_ratio,
       rank() OVER (ORDER BY obs_per_1000_km2) AS undersampled_rank
FROM counted
