-- uses: silver_build, cell_continents
-- Gini coefficient and top tenth of the cell counts per continent and decade.
WITH cells AS (
    SELECT continent, CAST(year // 10 * 10 AS BIGINT) AS decade, count(*) AS x,
           row_number() OVER (PARTITION BY continent, decade ORDER BY count(*)) AS i,
           count(*) OVER (PARTITION BY continent, decade) AS n
    FROM silver_build JOIN cell_continents USING (grid_cell)
    GROUP BY continent, decade, grid_cell
)
SELECT continent, decade, CAST(sum(x) AS BIGINT) AS observations, n AS grid_cells,
       sum((2 * i - n - 1) * x) / (n * sum(x)) AS gini,
       sum(x) FILTER (i > n - ceil(n / 10)) / sum(x) AS top_decile_share
FROM cells
GROUP BY continent, decade, n
