-- uses: silver_build, cell_continents
-- Every country and province seen in a cell.
SELECT DISTINCT md5(grid_cell) AS geo_key, grid_cell, lat_bin, lon_bin, country_clean AS country,
       state_province, hemisphere, continent,
       format('{}{} / {}{}', abs(lat_bin), if(lat_bin < 0, 'S', 'N'),
                             abs(lon_bin), if(lon_bin < 0, 'W', 'E')) AS grid_label
FROM silver_build JOIN cell_continents USING (grid_cell)
