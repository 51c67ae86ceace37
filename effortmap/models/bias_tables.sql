-- uses: silver_build, dim_geography, dim_geography_as_coded, dim_species_as_coded
-- The bias table twice: with true counts, and with those that repeated keys have inflated.
WITH per_cell AS (
    SELECT grid_cell, count(*) AS true_count,
           count(DISTINCT species) AS unique_species,
           count(DISTINCT observer_key) AS unique_observers,
           min(year) AS first_year, max(year) AS last_year
    FROM silver_build
    GROUP BY grid_cell
), totals AS (
    SELECT false AS inflated, g.* EXCLUDE (state_province), true_count AS n
    FROM dim_geography AS g JOIN per_cell USING (grid_cell)
    UNION ALL BY NAME
    SELECT true AS inflated, g.* EXCLUDE (state_province), count(*) AS n
    FROM dim_geography_as_coded AS g
    JOIN silver_build USING (grid_cell)
    JOIN dim_species_as_coded USING (species)
    GROUP BY ALL
), compared AS (
    SELECT *,
           rank() OVER (peers ORDER BY n) AS undersampled_rank,
           rank() OVER (peers ORDER BY n DESC) AS oversampled_rank,
           rank() OVER (PARTITION BY inflated, continent ORDER BY n)
               AS undersampled_rank_in_continent,
           quantile_cont(n, 0.25) OVER peers AS p25,
           quantile_cont(n, 0.5) OVER peers AS p50,
           quantile_cont(n, 0.75) OVER peers AS p75,
           avg(n) OVER peers AS global_avg,
           stddev_samp(n) OVER peers AS global_std,
           CAST(sum(n) OVER peers AS BIGINT) AS global_total
    FROM totals JOIN per_cell USING (grid_cell)
    WINDOW peers AS (PARTITION BY inflated)
)
SELECT * EXCLUDE (n, true_count), n AS total_observations,
       ((2000000 * n + global_total) // (2 * global_total)) / 1e4 AS pct_of_global,
       ((200 * n + unique_observers) // (2 * unique_observers)) / 1e2 AS obs_per_observer,
       ['Severely undersampled', 'Moderately undersampled', 'Near average', 'Oversampled']
           [1 + (n > p25)::INT + (n > p50)::INT + (n > p75)::INT] AS bias_category
FROM compared
