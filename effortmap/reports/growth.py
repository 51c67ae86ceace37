"""Reports on yearly coverage growth and the lag between observation and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import dates, grid
from effortmap.models.cleaning import filter_valid_records
from effortmap.operators.dedup import top_n_per_key


def compute_cumulative_coverage(clean_df: DataFrame) -> DataFrame:
    """Count observations, new cells and new species per region and year, with running totals.

    If observations rise while cells and species plateau, new effort goes to already sampled areas.
    """
    dimensions = ["grid_cell", "species", "year"]
    # Each row aggregates one cell, one species or one year; the other two dimensions are null.
    first_seen = (
        clean_df.withColumns({"continent": grid.continent(), "seen": F.col("year")})
        .groupingSets(
            [["continent", dim] for dim in dimensions], "continent", *dimensions
        )
        .agg(F.expr("min(seen) AS seen"), F.expr("count(*) AS rows"))
        .withColumn("region", grid.explode_regions())
        .groupBy("region", *dimensions)
        .agg(F.expr("min(seen) AS seen"), F.expr("sum(rows) AS rows"))
    )
    cumulative_window_sql = "OVER (PARTITION BY region ORDER BY year)"
    return (
        first_seen.groupBy("region", "seen")
        .agg(
            F.expr("sum(rows) FILTER (WHERE year IS NOT NULL) AS observations"),
            F.expr("count(grid_cell) AS new_cells"),
            F.expr("count(species) AS new_species"),
        )
        .withColumnRenamed("seen", "year")
        .selectExpr(
            "*",
            f"sum(observations) {cumulative_window_sql} AS observations_so_far",
            f"sum(new_cells) {cumulative_window_sql} AS cells_so_far",
            f"sum(new_species) {cumulative_window_sql} AS species_so_far",
        )
    )


def compute_reporting_lag(records: DataFrame) -> DataFrame:
    """Summarize the lag in calendar months from sighting to first valid ingestion, per region.

    A region whose records arrive years late can falsely appear undersampled in recent periods.
    Sightings dated after their ingestion have a negative lag and are counted in ``postdated``.
    """
    columns = ["occurrence_id", "ingested_at", "lat_bin", "lon_bin", "year", "month"]
    first_versions = top_n_per_key(
        filter_valid_records(records).select(*columns), columns[:1], ["ingested_at"]
    )
    histogram = (
        first_versions.withColumn("loaded", dates.to_utc_date("ingested_at"))
        .groupBy(
            grid.continent().alias("continent"),
            F.expr("(year(loaded) - year) * 12 + month(loaded) - month AS months"),
        )
        .count()
    )
    return (
        histogram.withColumn("region", grid.explode_regions())
        .groupBy("region")
        .agg(
            F.expr("sum(count) AS observations"),
            F.expr("sum(if(months < 0, count, 0)) AS postdated"),
            F.expr("sum(if(months <= 12, count, 0)) / sum(count) AS share_within_year"),
            F.expr("percentile(months, 0.5, count) AS median_months"),
            F.expr("percentile(months, 0.9, count) AS p90_months"),
        )
    )
