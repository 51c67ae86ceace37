"""Per-cell species richness estimates that account for sampling effort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import grid
from effortmap.operators.lineage import checkpoint
from effortmap.reports.cells import count_observations_and_species


def estimate_completeness(clean_df: DataFrame) -> DataFrame:
    """Compute the bias-corrected Chao1 richness estimate and Good's sample coverage per cell."""
    return (
        clean_df.groupBy("grid_cell", "species")
        .count()
        .groupBy("grid_cell")
        .agg(
            F.expr("sum(count) AS observations"),
            F.expr("count(*) AS unique_species"),
            F.expr("count_if(count = 1) AS singletons"),
            F.expr("count_if(count = 2) AS doubletons"),
        )
        .selectExpr(
            "*",
            "unique_species + singletons * (singletons - 1) / (2 * (doubletons + 1))"
            " AS estimated_species",
            "unique_species / estimated_species AS completeness",
            "(observations - singletons) / observations AS sample_coverage",
        )
    )


def compute_rarefied_richness(
    clean_df: DataFrame, sample_sizes: Sequence[int] = (10, 50, 500)
) -> DataFrame:
    """Compute the exact expected species count per cell for each sample size.

    Sample sizes above a cell's observation count are skipped. Species with equal abundance are
    evaluated once. The probability of missing a species is a ratio of binomial coefficients,
    computed in log space using the shorter of its two product forms.
    """
    log_miss_prob = """aggregate(sequence(0, least(abundance, sample_size) - 1), 0D,
        (total, i) -> total + log1p(-greatest(abundance, sample_size) / (observations - i)))"""
    inclusion_prob = (
        f"if(observations - abundance < sample_size, 1D, -expm1({log_miss_prob}))"
    )
    return (
        clean_df.groupBy("grid_cell", "species")
        .agg(F.expr("count(*) AS abundance"))
        .groupBy("grid_cell", "abundance")
        .agg(F.expr("count(*) AS alike"))
        .withColumn(
            "observations",
            F.expr("sum(abundance * alike) OVER (PARTITION BY grid_cell)"),
        )
        .withColumn("sample_size", F.explode(F.lit(list(sample_sizes))))
        .filter("sample_size <= observations")
        .groupBy("grid_cell", "sample_size", "observations")
        .agg(
            F.expr(
                f"least(greatest(sum(alike * {inclusion_prob}), 1), sample_size) AS expected_species"
            )
        )
    )


def fit_richness_to_effort(clean_df: DataFrame) -> DataFrame:
    """Predict each cell's richness from sampling effort using a power law fitted per continent."""
    cell_counts = count_observations_and_species(clean_df, "lat_bin", "lon_bin")
    cells = checkpoint(
        cell_counts.select(
            grid.grid_cell().alias("grid_cell"),
            grid.continent().alias("continent"),
            F.expr("total_observations AS observations"),
            "unique_species",
        )
    )
    continent_fits = (
        cells.groupBy("continent")
        .agg(
            F.expr("regr_slope(ln(unique_species), ln(observations)) AS slope"),
            F.expr("regr_intercept(ln(unique_species), ln(observations)) AS intercept"),
            F.expr(
                "count(*) >= 3 AND min(observations) < max(observations) AS determined"
            ),
        )
        .filter("determined")
    )
    return cells.join(F.broadcast(continent_fits), "continent", "left").selectExpr(
        *cells.columns,
        "slope",
        "exp(intercept + slope * ln(observations)) AS expected_species",
        "unique_species / expected_species AS richness_ratio",
    )
