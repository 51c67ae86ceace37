-- uses: first_messages
-- The bias report over the first valid message of each occurrence.
SELECT grid_cell, count(*) AS total_observations, count(DISTINCT species) AS unique_species,
       (count(*) - avg(count(*)) OVER peers) / nullif(stddev_samp(count(*)) OVER peers, 0)
           AS sampling_zscore,
       rank() OVER (ORDER BY count(*)) AS undersampled_rank,
       ['Severely undersampled', 'Moderately undersampled', 'Near average', 'Oversampled']
           [1 + (count(*) > quantile_cont(count(*), 0.25) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.5) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.75) OVER peers)::INT] AS bias_category
FROM first_messages
GROUP BY grid_cell
WINDOW peers AS ()
