-- uses: staging_view, dim_species, dim_date, fact_observations, bias_tables
-- The 37 checks twice: on the sound models, and on those whose dimensions repeat their keys.
WITH declared AS (
    SELECT * EXCLUDE (checks), unnest(checks) AS check_name
    FROM (SELECT model, unnest(names) AS column_name, checks FROM (VALUES
        ('silver_build', ['occurrence_id'], ['unique', 'not_null']),
        ('silver_build', ['species', 'latitude', 'longitude', 'grid_cell', 'year'], ['not_null']),
        ('staging_view', ['occurrence_id'], ['unique', 'not_null']),
        ('staging_view', ['species', 'latitude', 'longitude', 'grid_cell', 'year'], ['not_null']),
        ('dim_species', ['species_key', 'species'], ['unique', 'not_null']),
        ('dim_geography', ['geo_key', 'grid_cell'], ['unique', 'not_null']),
        ('dim_geography', ['continent'], ['not_null', 'accepted_values']),
        ('dim_date', ['date_key'], ['unique', 'not_null']),
        ('fact_observations', ['occurrence_id'], ['unique', 'not_null']),
        ('fact_observations', ['species_key', 'geo_key', 'date_key'],
         ['not_null', 'relationships']),
        ('bias_metrics', ['geo_key'], ['unique', 'not_null']),
        ('bias_metrics', ['bias_category'], ['accepted_values'])) AS listed(model, names, checks))
), model_rows AS (
    SELECT 'silver_build' AS model, unnest([false, true]) AS inflated, * FROM silver_build
    UNION ALL BY NAME
    SELECT 'staging_view' AS model, unnest([false, true]) AS inflated, * FROM staging_view
    UNION ALL BY NAME
    SELECT 'fact_observations' AS model, unnest([false, true]) AS inflated, * FROM fact_observations
    UNION ALL BY NAME SELECT 'dim_date' AS model, unnest([false, true]) AS inflated, * FROM dim_date
    UNION ALL BY NAME SELECT 'dim_species' AS model, false AS inflated, * FROM dim_species
    UNION ALL BY NAME SELECT 'dim_species' AS model, true AS inflated, * FROM dim_species_as_coded
    UNION ALL BY NAME SELECT 'dim_geography' AS model, false AS inflated, * FROM dim_geography
    UNION ALL BY NAME
    SELECT 'dim_geography' AS model, true AS inflated, * FROM dim_geography_as_coded
    UNION ALL BY NAME SELECT 'bias_metrics' AS model, * FROM bias_tables
), value_counts AS (
    SELECT inflated::BOOLEAN AS inflated, model, column_name, value, count(*) AS n,
           bool_or(model LIKE 'dim%') OVER (PARTITION BY inflated, column_name, value) AS has_parent
    FROM (SELECT COLUMNS(*)::VARCHAR FROM model_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (model, inflated))))
    GROUP BY inflated, model, column_name, value
)
SELECT inflated, model, column_name, check_name,
       CAST(coalesce(CASE check_name
           WHEN 'not_null' THEN sum(n) FILTER (value IS NULL)
           WHEN 'unique' THEN count(value) FILTER (n > 1)
           WHEN 'relationships' THEN sum(n) FILTER (value IS NOT NULL AND NOT has_parent)
           ELSE count(*) FILTER (value NOT IN (
               'North America', 'South America', 'Europe', 'Africa', 'Asia', 'Oceania',
               'Antarctica', 'Other',
               'Severely undersampled', 'Moderately undersampled', 'Near average', 'Oversampled'))
       END, 0) AS BIGINT) AS violations,
       violations = 0 AS passed
FROM (SELECT *, unnest([false, true]) AS inflated FROM declared)
LEFT JOIN value_counts USING (inflated, model, column_name)
GROUP BY inflated, model, column_name, check_name
