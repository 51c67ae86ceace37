-- uses: silver_build
-- Each cell's standing within a taxonomic class.
SELECT taxon_class, grid_cell, count(*) AS total_observations,
       count(DISTINCT species) AS unique_species,
       (count(*) - avg(count(*)) OVER peers) / nullif(stddev_samp(count(*)) OVER peers, 0)
           AS sampling_zscore,
       rank() OVER (peers ORDER BY count(*)) AS undersampled_rank,
       ['Severely undersampled', 'Moderately undersampled', 'Near average', 'Oversampled']
           [1 + (count(*) > quantile_cont(count(*), 0.25) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.5) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.75) OVER peers)::INT] AS bias_category
FROM (SELECT * REPLACE (coalesce(taxon_class, 'UNKNOWN') AS taxon_class) FROM silver_build)
GROUP BY taxon_class, grid_cell
WINDOW peers AS (PARTITION BY taxon_class)
