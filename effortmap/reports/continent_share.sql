-- uses: bias_metrics
-- Each continent's observations, average per cell and share of the world.
SELECT continent, CAST(sum(total_observations) AS BIGINT) AS observations, count(*) AS grid_cells,
       avg(total_observations) AS avg_per_cell,
       100 * observations / min(global_total) AS pct_of_global
FROM bias_metrics
GROUP BY continent
