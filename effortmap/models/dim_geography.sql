-- uses: silver_build, dim_geography_as_coded
-- Each cell with its most frequent country and province.
WITH votes AS (
    SELECT grid_cell, country_clean, state_province,
           count(*) OVER (PARTITION BY grid_cell, country_clean) AS for_country,
           count(state_province) OVER (PARTITION BY grid_cell, state_province) AS for_province
    FROM silver_build
), prevailing AS (
    SELECT grid_cell,
           first(country_clean ORDER BY for_country DESC, country_clean) AS country,
           first(state_province ORDER BY for_province DESC, state_province) AS state_province
    FROM votes
    GROUP BY grid_cell
)
SELECT *
FROM (SELECT DISTINCT * EXCLUDE (country, state_province) FROM dim_geography_as_coded)
JOIN prevailing USING (grid_cell)
