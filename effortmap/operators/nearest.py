"""Exact nearest-neighbour distances on the globe, using a spatial index of one-degree tiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortmap.functions.sphere import (
    AXES,
    min_great_circle_km,
    squared_chord_sql,
    unit_vector,
)
from effortmap.operators.joins import join_lookup

_TILE_DEGREES = (180, 60, 15, 3, 1)


def compute_nearest_distances(
    points: DataFrame, keys: Sequence[str], sites: DataFrame, output_col: str
) -> DataFrame:
    """Return each point's great-circle distance in km to the nearest site, or null if none exist.

    Both inputs need a valid ``latitude`` and ``longitude``, and ``keys`` must identify a point.
    Each point is joined only to the sites that could be nearest somewhere in its tile, at any
    distance. Points that are already partitioned by one of the keys are not shuffled.
    """
    tiled_points = points.select(
        *keys,
        F.expr("int(least(floor(latitude), 89)) AS _south"),
        F.expr("int(least(floor(longitude), 179)) AS _west"),
        unit_vector().alias("point"),
    )
    dot_product_diff = " + ".join(
        f"point.{axis} * (site.{axis} - best.{axis})" for axis in AXES
    )
    # Every tile has a candidate unless there are no sites. Prefer an inner join, since an outer
    # join would recompute a point's vector for each candidate.
    how = "left" if sites.isEmpty() else "inner"
    return (
        join_lookup(tiled_points, _build_tile_index(sites), ["_south", "_west"], how)
        .filter(f"site IS NULL OR {dot_product_diff} >= 0")
        .groupBy(*keys)
        .agg(min_great_circle_km("point", "site").alias(output_col))
    )


def _build_tile_index(sites: DataFrame) -> DataFrame:
    """Index candidate sites by tile, subdividing from hemispheres and pruning at each level."""
    candidates = (
        sites.select(unit_vector().alias("site"))
        .distinct()
        .selectExpr("site", "-90 AS _south", "explode(array(-180, 0)) AS _west")
    )
    for parent_size, child_size in zip(_TILE_DEGREES, _TILE_DEGREES[1:]):
        for bound_col in ("_south", "_west"):
            bounds = f"sequence({bound_col}, {bound_col} + {parent_size - child_size}, {child_size})"
            candidates = candidates.withColumn(bound_col, F.expr(f"explode({bounds})"))
        candidates = _prune_dominated_sites(candidates, child_size)
    return candidates


def _prune_dominated_sites(candidates: DataFrame, degrees: int) -> DataFrame:
    """Drop the sites that are farther than ``best`` from every point in a tile.

    ``best`` is the site nearest the tile's centre. It dominates another site when their bisecting
    plane is more than the tile's radius from the centre.
    """
    radius = math.radians(degrees) / math.sqrt(2)
    centre = unit_vector(f"_south + {degrees / 2}D", f"_west + {degrees / 2}D")
    tile_window = Window.partitionBy("_south", "_west")
    return (
        candidates.withColumn("centre", centre)
        .selectExpr(
            "site", "_south", "_west", f"{squared_chord_sql('centre', 'site')} AS gap"
        )
        .withColumn("best", F.expr("min(struct(gap, site))").over(tile_window))
        .filter(
            f"gap - best.gap <= {2 * radius}D * sqrt({squared_chord_sql('site', 'best.site')})"
        )
        .selectExpr("site", "_south", "_west", "best.site AS best")
    )
