-- uses: bronze_build, silver_build, staging_view, dim_species, dim_geography, dim_date
-- uses: fact_observations, bias_metrics, monthly_distribution
-- Every model's rows after a build that stopped in the marts and was restarted.
SELECT *
FROM (VALUES ('bronze_build', 'bronze', 1, (SELECT count(*) FROM bronze_build)),
             ('silver_build', 'silver', 1, (SELECT count(*) FROM silver_build)),
             ('staging_view', 'staging', 1, (SELECT count(*) FROM staging_view)),
             ('dim_species', 'marts', 2, (SELECT count(*) FROM dim_species)),
             ('dim_geography', 'marts', 2, (SELECT count(*) FROM dim_geography)),
             ('dim_date', 'marts', 2, (SELECT count(*) FROM dim_date)),
             ('fact_observations', 'marts', 2, (SELECT count(*) FROM fact_observations)),
             ('bias_metrics', 'metrics', 2, (SELECT count(*) FROM bias_metrics)),
             ('monthly_distribution', 'metrics', 2, (SELECT count(*) FROM monthly_distribution))
     ) AS models(model, layer, built_in_run, row_count)
