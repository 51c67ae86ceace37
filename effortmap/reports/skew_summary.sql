-- uses: bias_metrics
-- The shape of the cell counts per region.
SELECT region, count(*) AS grid_cells, avg(n) AS mean_obs, stddev_samp(n) AS std_obs,
       quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75,
       max(n) AS max_obs, mean_obs / p50 AS mean_to_median
FROM (SELECT total_observations AS n, unnest([continent, 'World']) AS region FROM bias_metrics)
GROUP BY region
