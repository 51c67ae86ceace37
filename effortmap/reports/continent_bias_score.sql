-- uses: bias_metrics
-- Each continent's surplus over an even spread, in standard deviations of a cell.
SELECT continent, CAST(sum(total_observations) AS BIGINT) AS observations, count(*) AS grid_cells,
       avg(total_observations) AS avg_per_cell,
       coalesce((avg_per_cell - min(global_avg)) / nullif(min(global_std), 0), 0) AS mean_zscore,
       mean_zscore * grid_cells AS bias_score
FROM bias_metrics
GROUP BY continent
