"""Estimate distinct counts, quantiles and frequent species using bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortmap.functions import dates, grid

SKETCH_TABLE = "metrics.cell_year_sketches"

# 2^13 HyperLogLog registers: a standard error of 1.15% in at most 8 KB.
_LOG_REGISTERS = 13
_TRACKED_SPECIES = 4096


def estimate_cell_distincts(clean_df: DataFrame) -> DataFrame:
    """Return each cell's exact row count and approximate distinct species and observer counts."""
    return _build_sketches(clean_df, "grid_cell").selectExpr(
        "grid_cell",
        "observations AS total_observations",
        "hll_sketch_estimate(species) AS approx_species",
        "hll_sketch_estimate(observers) AS approx_observers",
    )


def cell_year_sketches(clean_df: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of species and observers per cell and year."""
    return _build_sketches(clean_df, "lat_bin", "lon_bin", "year")


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge cell-year sketches by continent and decade, including worldwide and all-time totals."""

    def build_merge_exprs() -> list[Column]:
        return [
            F.expr("sum(observations) AS observations"),
            F.expr("hll_union_agg(species) AS species"),
            F.expr("hll_union_agg(observers) AS observers"),
        ]

    return (
        sketches.groupBy(
            grid.continent().alias("region"),
            dates.decade().cast("string").alias("period"),
        )
        .agg(*build_merge_exprs())
        .cube("region", "period")
        .agg(*build_merge_exprs())
        .selectExpr(
            "coalesce(region, 'World') AS region",
            "coalesce(period, 'ALL') AS period",
            "observations",
            "hll_sketch_estimate(species) AS approx_species",
            "hll_sketch_estimate(observers) AS approx_observers",
        )
    )


def estimate_fine_cell_quantiles(
    clean_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of 0.01-degree cell counts per region, with at most 0.01% rank error."""
    percentiles_sql = ", ".join(map(str, percentiles))
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        clean_df.withColumns(
            {**grid.fine_grid_indexes(), "continent": grid.continent()}
        )
        .withColumn("region", grid.explode_regions())
        .groupBy("region", "lat_index", "lon_index")
        .count()
        .groupBy("region")
        .agg(
            F.expr("count(*) AS fine_cells"),
            F.expr(f"percentile_approx(count, array({fractions_sql}), 10000) AS cuts"),
        )
        .selectExpr("*", f"posexplode(array({percentiles_sql})) AS (i, percent)")
        .selectExpr("region", "percent", "fine_cells", "cuts[i] AS cut_point")
    )


def find_frequent_species(clean_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all species with at least ``min_share`` of a continent's rows and none below half that.

    The frequent-items sketch has an error below 0.1% of the row count, so a threshold midway
    between the two bounds is safe for any ``min_share`` of 0.4% or more.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    return (
        clean_df.groupBy(grid.continent().alias("continent"))
        .agg(
            F.expr(f"approx_top_k(species, {top_k}, {_TRACKED_SPECIES}) AS top"),
            F.expr("count(*) AS continent_observations"),
        )
        .selectExpr(
            "continent",
            "inline(top) AS (species, approx_observations)",
            "continent_observations",
        )
        .filter(f"approx_observations >= {threshold} * continent_observations")
    )


def _build_sketches(clean_df: DataFrame, *group_cols: str) -> DataFrame:
    """Build HLL sketches per group. Names are hashed first because sketches skip empty strings."""
    return clean_df.groupBy(*group_cols).agg(
        F.expr("count(*) AS observations"),
        F.expr(f"hll_sketch_agg(xxhash64(species), {_LOG_REGISTERS}) AS species"),
        F.expr(
            f"hll_sketch_agg(xxhash64(observer_key), {_LOG_REGISTERS}) AS observers"
        ),
    )
