-- uses: bias_metrics
-- Cells and observations per region and category.
SELECT region, bias_category, count(*) AS grid_cells,
       CAST(sum(total_observations) AS BIGINT) AS observations,
       min(total_observations) AS min_observations, max(total_observations) AS max_observations,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY region) AS pct_of_cells
FROM (SELECT *, unnest([continent, 'World']) AS region FROM bias_metrics)
GROUP BY region, bias_category
