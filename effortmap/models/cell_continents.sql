-- uses: valid_records, continent_boxes
-- The continent of every cell in use: the first box that holds its south-west corner.
SELECT grid_cell, coalesce(arg_min(name, priority), 'Other') AS continent
FROM (SELECT DISTINCT grid_cell, lat_bin, lon_bin FROM valid_records)
LEFT JOIN continent_boxes ON lat_bin BETWEEN south AND north AND lon_bin BETWEEN west AND east
GROUP BY grid_cell
