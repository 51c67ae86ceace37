"""Metric tables for dashboards, built from the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.numbers import rounded_ratio
from effortmap.operators.distribution import with_distribution_stats
from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import checkpoint

REGION_COLUMNS = ("continent", "country", "hemisphere")

_BIAS_COLUMNS = """
    geo_key grid_cell lat_bin lon_bin country continent hemisphere grid_label
    total_observations unique_species unique_observers first_year last_year
    pct_of_global obs_per_observer
    undersampled_rank oversampled_rank undersampled_rank_in_continent bias_category
    p25 p50 p75 global_avg global_std global_total
""".split()

MONTHLY_COLUMNS = """
    year month month_name season continent country hemisphere
    observations species_richness active_observers
""".split()


def bias_metrics(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Compute counts, shares, ranks and the bias category for each grid cell.

    The fact table is aggregated before the dimension join, so fan-out cannot inflate the counts.
    Keys are shuffled as binary, which is half the size of the hex strings.
    """
    counts = fact.groupBy(F.unhex("geo_key").alias("geo_key")).agg(
        F.expr("count(*) AS total_observations"),
        F.expr("count(DISTINCT unhex(species_key)) AS unique_species"),
        F.expr("count(DISTINCT recorded_by) AS unique_observers"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
    )
    counts = counts.withColumn("geo_key", F.lower(F.hex("geo_key")))
    return with_relative_metrics(counts.join(geography, "geo_key"))


def with_relative_metrics(cells: DataFrame) -> DataFrame:
    """Add ranks, ratios, bias category and global statistics to geography rows with counts."""
    cells = checkpoint(cells)
    with_global_stats = with_distribution_stats(
        cells,
        "total_observations",
        [
            "undersampled_rank",
            "oversampled_rank",
            "bias_category",
            "p25",
            "p50",
            "p75",
            "mean AS global_avg",
            "std AS global_std",
            "total AS global_total",
        ],
    )
    ranked = with_rank_in_continent(with_global_stats, cells)
    ratios = {
        "pct_of_global": rounded_ratio("100BD * total_observations", "global_total", 4),
        "obs_per_observer": rounded_ratio("total_observations", "unique_observers", 2),
    }
    return ranked.withColumns(ratios).selectExpr(*_BIAS_COLUMNS)


def with_rank_in_continent(cells: DataFrame, population: DataFrame) -> DataFrame:
    """Add each cell's rank within its continent, relative to the materialised ``population``."""
    rank = "undersampled_rank AS undersampled_rank_in_continent"
    return with_distribution_stats(
        cells, "total_observations", [rank], ["continent"], population
    )


def monthly_distribution(
    fact: DataFrame, geography: DataFrame, months: DataFrame
) -> DataFrame:
    """Count observations, distinct species and distinct observers by month and cell region."""
    enriched = join_lookup(
        fact, geography.select("geo_key", *REGION_COLUMNS), ["geo_key"]
    )
    counts = enriched.groupBy("year", "month", *REGION_COLUMNS).agg(
        F.expr("count(*) AS observations"),
        F.expr("count(DISTINCT unhex(species_key)) AS species_richness"),
        F.expr("count(DISTINCT recorded_by) AS active_observers"),
    )
    return counts.join(months, ["year", "month"]).selectExpr(*MONTHLY_COLUMNS)
