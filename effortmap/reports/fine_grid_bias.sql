-- uses: silver_build
-- Ranks and categories of the 0.01-degree cells.
SELECT CAST(floor(latitude * 100) AS BIGINT) AS lat_index,
       CAST(floor(longitude * 100) AS BIGINT) AS lon_index,
       count(*) AS total_observations, count(DISTINCT species) AS unique_species,
       rank() OVER (ORDER BY count(*)) AS undersampled_rank,
       rank() OVER (ORDER BY count(*) DESC) AS oversampled_rank,
       ['Severely undersampled', 'Moderately undersampled', 'Near average', 'Oversampled']
           [1 + (count(*) > quantile_cont(count(*), 0.25) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.5) OVER peers)::INT
              + (count(*) > quantile_cont(count(*), 0.75) OVER peers)::INT] AS bias_category
FROM silver_build
GROUP BY lat_index, lon_index
WINDOW peers AS ()
