-- uses: silver_build
-- Twenty greedy picks among the cells with at most the median count.
WITH RECURSIVE candidates AS (
    SELECT grid_cell, count(*) AS observations, list(DISTINCT species) AS names
    FROM silver_build
    GROUP BY grid_cell
    QUALIFY count(*) <= quantile_cont(count(*), 0.5) OVER ()
), picks(pick, grid_cell, observations, new_species, covered) AS (
    SELECT 0, '', 0::BIGINT, 0::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT pick + 1, c.grid_cell, c.observations,
           len(list_distinct(covered || names)) - len(covered) AS gain,
           list_distinct(covered || names)
    FROM picks JOIN candidates AS c ON NOT list_has_all(covered, names)
    WHERE pick < 20
    QUALIFY row_number() OVER (ORDER BY gain DESC, c.observations, c.grid_cell) = 1
)
SELECT * EXCLUDE (covered), len(covered) AS covered_species FROM picks WHERE pick > 0
