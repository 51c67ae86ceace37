-- uses: silver_build, bias_metrics
-- The share of each species' cells that hold at most the median count.
SELECT species,
       (SELECT threat_status FROM taxa
        WHERE taxon_name = species AND taxon_rank = 'SPECIES' AND accepted_key IS NULL
        ORDER BY taxon_key LIMIT 1) AS threat_status,
       count(*) AS observations, count(DISTINCT grid_cell) AS range_cells,
       count(DISTINCT grid_cell) FILTER (total_observations <= p50) AS undersampled_cells,
       undersampled_cells / range_cells AS exposure
FROM silver_build JOIN bias_metrics USING (grid_cell)
GROUP BY species
