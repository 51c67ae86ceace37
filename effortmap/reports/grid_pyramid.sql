-- uses: silver_build
-- Z-scores and categories at four cell sizes.
SELECT cell_size, floor(latitude / cell_size) * cell_size + 0 AS lat_bin,
       floor(longitude / cell_size) * cell_size + 0 AS lon_bin,
       count(*) AS total_observations, count(DISTINCT species) AS unique_species,
       (count(*) - avg(count(*)) OVER peers) / nullif(stddev_samp(count(*)) OVER peers, 0)
           AS sampling_zscore,
       ['Severely undersampled', 'Moderately undersampled', 'Near average', 'Oversampled']
           [1 + (count(*) > quantile_cont(count(*), 0.25) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.5) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.75) OVER peers)::INT] AS bias_category
FROM (SELECT *, unnest([0.25, 1, 5, 10]::DOUBLE[]) AS cell_size FROM silver_build)
GROUP BY 1, 2, 3
WINDOW peers AS (PARTITION BY cell_size)
