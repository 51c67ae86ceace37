-- uses: bias_metrics
-- The ten least sampled cells of each continent, with ties.
SELECT continent, grid_cell, grid_label, country, total_observations, last_year,
       undersampled_rank, undersampled_rank_in_continent
FROM bias_metrics
WHERE undersampled_rank_in_continent <= 10
