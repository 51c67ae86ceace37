-- uses: silver_build
-- The 27 rows of each cell with the smallest hash, weighted back to the cell's total.
SELECT occurrence_id, grid_cell, species,
       count(*) OVER cell / least(count(*) OVER cell, 27) AS weight
FROM silver_build
WINDOW cell AS (PARTITION BY grid_cell)
QUALIFY row_number() OVER (cell ORDER BY md5(occurrence_id), occurrence_id) <= 27
