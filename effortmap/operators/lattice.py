"""Neighbour joins on an integer grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_cells_around(cells: DataFrame, steps: int, degrees: int) -> DataFrame:
    """Explode each row into one row per cell within ``steps`` on both axes, including its own.

    The ``around`` struct holds the neighbour's ``lat_bin``, its ``lon_bin`` (wrapped at the
    antimeridian) and its ``distance`` in cells.
    """
    offsets = F.expr(f"explode(sequence({-steps}, {steps}))")
    neighbour_expr = f"""struct(
        lat_bin + _dy * {degrees} AS lat_bin,
        pmod(lon_bin + _dx * {degrees} + 180, 360) - 180 AS lon_bin,
        sqrt(_dy * _dy + _dx * _dx) AS distance) AS around"""
    return (
        cells.withColumn("_dy", offsets)
        .withColumn("_dx", offsets)
        .selectExpr(*cells.columns, neighbour_expr)
    )


def find_nearby_pairs(
    left: DataFrame,
    right: DataFrame,
    axes: Sequence[str],
    radius: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pair rows with equal ``keys`` that differ by at most ``radius`` on every axis.

    Returns the two rows as the structs ``a`` and ``b``. Grid points must be unique per key on each
    side. The join is keyed on grid blocks, so the rows per join key are bounded by the points in a
    block, regardless of data density. A sort-merge join is forced because Spark's size estimates
    ignore that the right side is exploded, and would otherwise cause it to be broadcast.
    """
    block_size = 2 * radius + 1
    block_cols = {f"_block_{axis}": axis for axis in axes}
    left_binned = left.selectExpr(
        *keys,
        "struct(*) AS a",
        *(f"floor({x} / {block_size}) AS {name}" for name, x in block_cols.items()),
    )
    right_binned = right.selectExpr(*keys, "struct(*) AS b")
    for name, axis in block_cols.items():
        first, last = (
            f"floor((b.{axis} + {offset}) / {block_size})"
            for offset in (-radius, radius)
        )
        right_binned = right_binned.withColumn(
            name, F.expr(f"explode(sequence({first}, {last}))")
        )
    within_radius = " AND ".join(
        f"abs(a.{axis} - b.{axis}) <= {radius}" for axis in axes
    )
    return (
        left_binned.join(right_binned.hint("merge"), [*keys, *block_cols])
        .filter(within_radius)
        .select("a", "b")
    )
