-- uses: bias_metrics
-- Each cell's z-score and rank.
SELECT grid_cell, grid_label, continent, total_observations,
       (total_observations - global_avg) / nullif(global_std, 0) AS sampling_zscore,
       undersampled_rank
FROM bias_metrics
