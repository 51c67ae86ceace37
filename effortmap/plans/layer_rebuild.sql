-- uses: valid_records, cell_continents
-- Each model's rows when built from the earlier records, and after all but the metrics follow.
WITH builds AS (
    FROM (VALUES (true, TIMESTAMPTZ '2026-04-01 00:00:00Z'), (false, 'infinity')) AS b(early, until)
), clean AS (
    FROM valid_records JOIN builds ON ingested_at < until
    QUALIFY row_number() OVER (PARTITION BY early, occurrence_id
                               ORDER BY (year, month, ingested_at) DESC) = 1
), cells AS (
    SELECT early, grid_cell, country_clean AS country FROM clean GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY early, grid_cell ORDER BY count(*) DESC, country) = 1
), model_rows AS (
    SELECT 'bronze_build' AS model, early FROM occurrences JOIN builds ON ingested_at < until
    UNION ALL SELECT unnest(['silver_build', 'staging_view', 'fact_observations']), early FROM clean
    UNION ALL SELECT 'dim_species', early FROM clean GROUP BY early, species
    UNION ALL SELECT 'dim_date', early FROM clean GROUP BY early, year, month
    UNION ALL SELECT unnest(['dim_geography', 'bias_metrics']), early FROM cells
    UNION ALL SELECT 'monthly_distribution', early
    FROM clean JOIN cells USING (early, grid_cell) JOIN cell_continents USING (grid_cell)
    GROUP BY early, year, month, continent, country, hemisphere
)
SELECT model, count(*) FILTER (early) AS rows_before,
       count(*) FILTER (early = (model IN ('bias_metrics', 'monthly_distribution'))) AS rows_after
FROM unnest(['bronze_build', 'silver_build', 'staging_view', 'dim_species', 'dim_geography',
             'dim_date', 'fact_observations', 'bias_metrics', 'monthly_distribution']) AS m(model)
LEFT JOIN model_rows USING (model)
GROUP BY model
