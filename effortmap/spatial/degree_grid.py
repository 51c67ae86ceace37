"""Neighbourhood analyses on the one-degree grid, which has 64,800 cells regardless of data size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import grid
from effortmap.operators.components import connected_components
from effortmap.operators.distribution import (
    filter_at_most_median,
    with_distribution_stats,
)
from effortmap.operators.lattice import with_cells_around
from effortmap.operators.lineage import checkpoint, materialize_with_metrics

CELL_KEYS = ["lat_bin", "lon_bin"]


def bin_to_degree_grid(df: DataFrame) -> DataFrame:
    """Return the rows inside the grid, with ``lat_bin`` and ``lon_bin`` in whole degrees."""
    return df.filter(grid.in_degree_grid()).withColumns(grid.cell_bins(1))


def count_by_degree_cell(clean_df: DataFrame) -> DataFrame:
    """Count the ``observations`` in each sampled one-degree cell."""
    return (
        bin_to_degree_grid(clean_df)
        .groupBy(*CELL_KEYS)
        .agg(F.expr("count(*) AS observations"))
    )


def compute_neighbourhood_scores(clean_df: DataFrame) -> DataFrame:
    """Compute Getis-Ord Gi* on log counts for each sampled cell and its sampled neighbours."""
    cells, global_stats = _with_log_moments(count_by_degree_cell(clean_df))
    z_score_sql = (
        "try_divide(sum(ln(observations)) - count(*) * {mean!r}D,"
        " {spread!r}D * sqrt(try_divide(count(*) * ({cells} - count(*)), {cells} - 1)))"
    ).format(**global_stats)
    return (
        with_cells_around(cells, 1, degrees=1)
        .groupBy("around.lat_bin", "around.lon_bin")
        .agg(
            F.expr(
                "sum(observations) FILTER (WHERE around.distance = 0) AS observations"
            ),
            F.expr("int(count(*)) AS neighbourhood_cells"),
            F.expr("sum(observations) AS neighbourhood_observations"),
            F.expr(f"{z_score_sql} AS hotspot_z"),
        )
        .filter("observations IS NOT NULL")
    )


def compute_correlogram(clean_df: DataFrame, max_distance: int = 10) -> DataFrame:
    """Compute Moran's I of sampled cells' log counts per integer distance up to ``max_distance``.

    Sampling effort is no longer autocorrelated at the distance where it falls to about zero.
    Blocks for cross-validation and for thinning should be at least that many degrees wide.
    """
    cells, global_stats = _with_log_moments(count_by_degree_cell(clean_df))
    z_score_sql = "try_divide(ln(observations) - {mean!r}D, {spread!r}D)".format(
        **global_stats
    )
    return (
        with_cells_around(cells, max_distance, degrees=1)
        .selectExpr(
            "around.lat_bin",
            "around.lon_bin",
            "int(rint(around.distance)) AS distance",
            f"{z_score_sql} AS here",
        )
        .filter(f"distance BETWEEN 1 AND {max_distance}")
        .join(
            F.broadcast(cells.selectExpr(*CELL_KEYS, f"{z_score_sql} AS there")),
            CELL_KEYS,
        )
        .groupBy("distance")
        .agg(
            F.expr("count(*) div 2 AS cell_pairs"),
            F.expr("avg(here * there) AS morans_i"),
        )
    )


def find_undersampled_regions(clean_df: DataFrame) -> DataFrame:
    """Group adjacent cells with at most the median count into regions, keyed by their first cell."""
    undersampled = checkpoint(
        filter_at_most_median(
            checkpoint(count_by_degree_cell(clean_df)), "observations"
        ).withColumn("node", F.expr("lat_bin * 360 + lon_bin"))
    )
    edges = (
        with_cells_around(undersampled, 1, degrees=1)
        .selectExpr("node AS a", "around.lat_bin * 360 + around.lon_bin AS b")
        .filter("a < b")
        .join(F.broadcast(undersampled.selectExpr("node AS b")), "b", "semi")
    )
    region_window = "OVER (PARTITION BY coalesce(component, node))"
    return undersampled.join(
        F.broadcast(connected_components(edges)), "node", "left"
    ).selectExpr(
        *CELL_KEYS,
        "observations",
        f"min_by(lat_bin, node) {region_window} AS region_lat_bin",
        f"min_by(lon_bin, node) {region_window} AS region_lon_bin",
        f"count(*) {region_window} AS region_cells",
        f"sum(observations) {region_window} AS region_observations",
    )


def compute_grid_shift_sensitivity(
    clean_df: DataFrame, degrees: int = grid.CELL_DEGREES
) -> DataFrame:
    """Measure how sensitive each sampled one-degree cell's category is to the grid origin.

    A grid with cell size ``degrees`` is evaluated at every whole-degree offset. ``agreement`` is
    the share of those grids that give the same ``bias_category`` as the unshifted grid, and
    ``undersampled_share`` is the share that put the cell at or below the median.
    """
    cell_shifts = count_by_degree_cell(clean_df).selectExpr(
        "*", f"explode(sequence(0, {degrees**2 - 1})) AS shift"
    )
    block_key_sql = (
        f"shift, floor((lat_bin - shift div {degrees}) / {degrees}),"
        f" pmod(lon_bin - shift % {degrees}, 360) div {degrees}"
    )
    blocks = checkpoint(
        cell_shifts.selectExpr(
            "*",
            f"sum(observations) OVER (PARTITION BY {block_key_sql}) AS n",
            f"row_number() OVER (PARTITION BY {block_key_sql} ORDER BY lat_bin, lon_bin) AS member",
        )
    )
    unshifted_sql = (
        "max(if(shift = 0, bias_category, NULL)) OVER (PARTITION BY lat_bin, lon_bin)"
    )
    return (
        with_distribution_stats(
            blocks,
            "n",
            ["bias_category", "p50"],
            ["shift"],
            blocks.filter("member = 1"),
        )
        .withColumn("unshifted", F.expr(unshifted_sql))
        .groupBy(*CELL_KEYS, "observations", "unshifted")
        .agg(
            F.expr("avg(int(bias_category = unshifted)) AS agreement"),
            F.expr("avg(int(n <= p50)) AS undersampled_share"),
        )
        .withColumnRenamed("unshifted", "bias_category")
    )


def with_chebyshev_distance(
    cells: DataFrame, targets: DataFrame, output_col: str
) -> DataFrame:
    """Add each cell's Chebyshev distance to the nearest target cell, or null if there are none.

    The distance is separable by axis. The first pass computes the east-west distance from every
    column to the nearest target in each grid row. The second takes each cell's minimum distance
    over its column, which has at most 180 rows.
    """
    row_window = "OVER (PARTITION BY lat_bin ORDER BY lon_bin)"
    intervals = targets.selectExpr(
        "lat_bin",
        "lon_bin AS west",
        f"coalesce(lead(lon_bin) {row_window}, first(lon_bin) {row_window} + 360) AS east",
    )
    distances_by_lon = (
        intervals.withColumn("x", F.expr("explode(sequence(west, east - 1))"))
        .groupBy(F.expr("pmod(x + 180, 360) - 180 AS lon_bin"))
        .agg(
            F.expr(
                "collect_list(struct(lat_bin AS y, least(x - west, east - x) AS dx)) AS rows"
            )
        )
    )
    distance_sql = (
        "array_min(transform(rows, row -> greatest(abs(row.y - lat_bin), row.dx)))"
    )
    return cells.join(F.broadcast(distances_by_lon), "lon_bin", "left").selectExpr(
        *cells.columns, f"{distance_sql} AS {output_col}"
    )


def _with_log_moments(cells: DataFrame) -> tuple[DataFrame, dict]:
    """Return the materialized cells, with their count and the mean and stddev of log counts."""
    return materialize_with_metrics(
        cells,
        cells="count(*)",
        mean="coalesce(avg(ln(observations)), 0)",
        spread="if(min(observations) < max(observations), stddev_pop(ln(observations)), 0)",
    )
