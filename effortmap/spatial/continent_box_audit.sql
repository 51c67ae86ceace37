-- uses: silver_build, cell_continents, polygon_continents
-- Rows and cells per pair of continent by box and by outline.
SELECT box.continent AS box_continent, outline.continent AS polygon_continent,
       count(*) AS observations, count(DISTINCT grid_cell) AS grid_cells,
       count(*) / sum(count(*)) OVER (PARTITION BY box.continent) AS share_of_box,
       box.continent = outline.continent AS agrees
FROM silver_build
JOIN cell_continents AS box USING (grid_cell)
JOIN polygon_continents AS outline USING (occurrence_id)
GROUP BY box.continent, outline.continent
