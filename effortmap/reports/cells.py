"""Sampling bias rankings and categories per grid cell, at one or more resolutions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import grid
from effortmap.functions.categories import FIXED_THRESHOLDS, bias_category
from effortmap.functions.text import coalesce_unknown
from effortmap.models.metrics import with_rank_in_continent
from effortmap.operators.distribution import with_distribution_stats
from effortmap.operators.lineage import checkpoint

PYRAMID_DEGREES = (0.25, 1.0, 5.0, 10.0)

_COUNT_COLUMN = "total_observations"


def count_by_cell(clean_df: DataFrame) -> DataFrame:
    """Return each sampled cell's ID, label, continent and ``total_observations``."""
    counts = clean_df.groupBy("lat_bin", "lon_bin").agg(
        F.expr(f"count(*) AS {_COUNT_COLUMN}")
    )
    return _with_cell_attributes(counts).select(
        "grid_cell", "grid_label", "continent", _COUNT_COLUMN
    )


def compute_zscores(clean_df: DataFrame) -> DataFrame:
    """Compute the z-score and rank of each cell's observation count."""
    stat_columns = ["sampling_zscore", "undersampled_rank"]
    return with_distribution_stats(
        checkpoint(count_by_cell(clean_df)), _COUNT_COLUMN, stat_columns
    )


def find_least_sampled_cells(clean_df: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return each continent's least sampled cells up to ``max_rank``, including all ties."""
    cells = checkpoint(
        _with_cell_attributes(
            clean_df.groupBy("lat_bin", "lon_bin", "country_clean")
            .agg(F.expr("count(*) AS n"), F.expr("max(year) AS last_year"))
            .groupBy("lat_bin", "lon_bin")
            .agg(
                F.expr("min_by(country_clean, struct(-n, country_clean)) AS country"),
                F.expr(f"sum(n) AS {_COUNT_COLUMN}"),
                F.expr("max(last_year) AS last_year"),
            )
        ).select(
            "continent",
            "grid_cell",
            "grid_label",
            "country",
            _COUNT_COLUMN,
            "last_year",
        )
    )
    ranked = with_rank_in_continent(
        with_distribution_stats(cells, _COUNT_COLUMN, ["undersampled_rank"]), cells
    )
    return ranked.filter(f"undersampled_rank_in_continent <= {max_rank}")


def classify_by_fixed_cuts(
    clean_df: DataFrame, thresholds: Sequence[float] = FIXED_THRESHOLDS
) -> DataFrame:
    """Classify cells by three fixed thresholds and compare with this run's quartile categories."""
    cells = checkpoint(count_by_cell(clean_df).select("grid_cell", _COUNT_COLUMN))
    with_fixed_category = cells.withColumn(
        "fixed_category", bias_category(_COUNT_COLUMN, thresholds)
    )
    classified = with_distribution_stats(
        with_fixed_category, _COUNT_COLUMN, ["bias_category"]
    )
    return classified.withColumn("agrees", F.expr("fixed_category = bias_category"))


def rank_fine_grid_cells(clean_df: DataFrame) -> DataFrame:
    """Compute exact ranks and bias categories for all 0.01-degree cells."""
    cells = count_observations_and_species(
        clean_df.withColumns(grid.fine_grid_indexes()), "lat_index", "lon_index"
    )
    stat_columns = ["undersampled_rank", "oversampled_rank", "bias_category"]
    return with_distribution_stats(checkpoint(cells), _COUNT_COLUMN, stat_columns)


def build_bias_pyramid(
    clean_df: DataFrame, cell_sizes: Sequence[float] = PYRAMID_DEGREES
) -> DataFrame:
    """Build the bias map at each cell size. Every size must be a multiple of the smallest.

    Records are counted once at the smallest size, and those counts are rolled up to the others.
    """
    min_size = min(cell_sizes)
    if any(size % min_size for size in cell_sizes):
        raise ValueError(f"every cell size must be a multiple of {min_size}")
    base_counts = clean_df.groupBy(
        F.expr(f"floor(latitude / {min_size}D) * {min_size}D AS south"),
        F.expr(f"floor(longitude / {min_size}D) * {min_size}D AS west"),
        "species",
    ).count()
    exploded = base_counts.withColumn(
        "cell_size", F.explode(F.lit([float(size) for size in cell_sizes]))
    )
    binned = exploded.selectExpr(
        "*",
        "floor(south / cell_size) * cell_size AS lat_bin",
        "floor(west / cell_size) * cell_size AS lon_bin",
    )
    cells = count_observations_and_species(
        binned, "cell_size", "lat_bin", "lon_bin", weight="count"
    )
    stat_columns = ["sampling_zscore", "bias_category"]
    return with_distribution_stats(
        checkpoint(cells), _COUNT_COLUMN, stat_columns, ["cell_size"]
    )


def rank_cells_by_class(clean_df: DataFrame) -> DataFrame:
    """Compute each cell's z-score, rank and bias category within each taxonomic class."""
    with_taxon_class = clean_df.withColumn(
        "taxon_class", coalesce_unknown("taxon_class")
    )
    cells = checkpoint(
        count_observations_and_species(with_taxon_class, "taxon_class", "grid_cell")
    )
    stat_columns = ["sampling_zscore", "undersampled_rank", "bias_category"]
    return with_distribution_stats(cells, _COUNT_COLUMN, stat_columns, ["taxon_class"])


def count_observations_and_species(
    df: DataFrame, *keys: str, weight: str = "1"
) -> DataFrame:
    """Return ``total_observations`` (the sum of ``weight``) and ``unique_species`` per key."""
    return df.groupBy(*keys).agg(
        F.expr(f"sum({weight}) AS {_COUNT_COLUMN}"),
        F.expr("count(DISTINCT species) AS unique_species"),
    )


def _with_cell_attributes(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {
            "grid_cell": grid.grid_cell(),
            "grid_label": grid.grid_label(),
            "continent": grid.continent(),
        }
    )
