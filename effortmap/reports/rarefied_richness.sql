-- uses: silver_build
-- The expected species in a draw of 10, 50 and 500 of a cell's rows.
WITH abundances AS (
    SELECT grid_cell, count(*) AS k,
           CAST(sum(count(*)) OVER (PARTITION BY grid_cell) AS BIGINT) AS n
    FROM silver_build
    GROUP BY grid_cell, species
)
SELECT grid_cell, m AS sample_size, n AS observations,
       sum(1 - list_product([greatest(n - k - i, 0) / (n - i) FOR i IN range(m)]))
           AS expected_species
FROM (SELECT *, unnest([10, 50, 500]) AS m FROM abundances)
WHERE m <= n
GROUP BY grid_cell, m, n
