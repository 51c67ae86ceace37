-- uses: volume_gate, refreshed_rows
-- The bias table of the refreshed store.
WITH cells AS (
    SELECT lat_bin, lon_bin, continent, first(code ORDER BY votes DESC, code) AS country,
           count(*) AS n, count(DISTINCT species) AS unique_species,
           count(DISTINCT observer) AS unique_observers
    FROM (SELECT *, count(*) OVER (PARTITION BY lat_bin, lon_bin, code) AS votes FROM refreshed_rows)
    GROUP BY lat_bin, lon_bin, continent
)
SELECT lat_bin || '_' || lon_bin AS grid_cell, country, continent,
       n AS total_observations, unique_species, unique_observers,
       rank() OVER (ORDER BY n) AS undersampled_rank,
       CASE WHEN n <= quantile_cont(n, 0.25) OVER () THEN 'Severely undersampled'
            WHEN n <= quantile_cont(n, 0.5) OVER () THEN 'Moderately undersampled'
            WHEN n <= quantile_cont(n, 0.75) OVER () THEN 'Near average'
            ELSE 'Oversampled' END AS bias_category,
       NOT (SELECT passed FROM volume_gate) AS loaded
FROM cells
