"""Red List range size metrics: extent of occurrence (EOO) and area of occupancy (AOO)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.sphere import EARTH_RADIUS_KM
from effortmap.operators.hulls import compute_hull_areas
from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import checkpoint, spill
from effortmap.operators.parallel import run_in_parallel
from effortmap.quality.coordinates import longitude_outliers, suspect_positions
from effortmap.taxonomy.species import get_threat_statuses

SQUARE_KM = 2

# Area thresholds for Red List criterion B, in km2.
EXTENT_LIMITS = {"CR": 100, "EN": 5_000, "VU": 20_000}
OCCUPANCY_LIMITS = {"CR": 10, "EN": 500, "VU": 2_000}

_SQUARES_PER_RADIAN = EARTH_RADIUS_KM / SQUARE_KM
_SQUARES_AROUND_EQUATOR = round(2 * math.pi * _SQUARES_PER_RADIAN)


def compute_range_sizes(clean_df: DataFrame, taxa: DataFrame) -> DataFrame:
    """Compute each species' recorded range size and the threat categories implied by size alone.

    ``occupancy_km2`` is the total area of occupied 2 km squares in an equal-area projection, and
    ``extent_km2`` is the area of their convex hull. The projection is split at the antimeridian or
    the prime meridian, whichever gives the smaller hull. Coordinates that are out of range, at
    (0, 0), or latitude or longitude outliers for the species count only toward ``suspect``.

    Each metric has its own category, which is null above all thresholds. ``too_few_records`` flags
    species whose occupancy category would be unchanged if every record were in a distinct square.
    ``only_looks_threatened`` flags those that also have a wide extent or are listed as Least
    Concern.
    """
    positions = spill(
        clean_df.select("occurrence_id", "species", "latitude", "longitude")
    )
    suspect_df = _find_suspect_records(positions)
    # Aggregate by grid row and side of the prime meridian, which is enough for either split.
    grid_rows = checkpoint(
        join_lookup(
            positions, suspect_df.select("occurrence_id"), ["occurrence_id"], "anti"
        )
        .groupBy(
            "species",
            F.expr(f"floor(radians(longitude) * {_SQUARES_PER_RADIAN}D) AS x"),
            F.expr(f"floor(sin(radians(latitude)) * {_SQUARES_PER_RADIAN}D) AS y"),
        )
        .count()
        .groupBy(
            "species", "y", F.expr(f"if(x < 0, {_SQUARES_AROUND_EQUATOR}, 0) AS turn")
        )
        .agg(
            F.expr("sum(count) AS rows"),
            F.expr("count(*) AS squares"),
            F.expr("array(min(x), max(x)) AS ends"),
        )
    )
    endpoints = grid_rows.selectExpr(
        "species", "y", "turn", "explode(ends) AS end"
    ).selectExpr("species", "y", "posexplode(array(end, end + turn)) AS (cut, x)")
    sizes = (
        compute_hull_areas(endpoints, ["species", "cut"])
        .unionByName(grid_rows, allowMissingColumns=True)
        .unionByName(suspect_df, allowMissingColumns=True)
        .groupBy("species")
        .agg(
            F.expr("coalesce(sum(rows), 0) AS observations"),
            F.expr("count(suspect) AS suspect"),
            F.expr(f"sum(squares) * {SQUARE_KM**2} AS occupancy_km2"),
            F.expr(f"bigint(min(area) * {SQUARE_KM**2}) AS extent_km2"),
        )
    )
    best_case_category_sql = _category_sql(
        f"observations * {SQUARE_KM**2}", OCCUPANCY_LIMITS
    )
    return sizes.join(get_threat_statuses(taxa), "species", "left").selectExpr(
        "*",
        f"{_category_sql('extent_km2', EXTENT_LIMITS)} AS extent_category",
        f"{_category_sql('occupancy_km2', OCCUPANCY_LIMITS)} AS occupancy_category",
        f"observations = 0 OR (occupancy_category = {best_case_category_sql}) IS TRUE AS too_few_records",
        "observations > 0 AND too_few_records"
        " AND (extent_category IS NULL OR threat_status <=> 'LC') AS only_looks_threatened",
    )


def _find_suspect_records(positions: DataFrame) -> DataFrame:
    """Return the distinct records that fail any coordinate quality check."""
    checks = (
        partial(check, positions) for check in (suspect_positions, longitude_outliers)
    )
    suspect_df, outliers_df = run_in_parallel(positions.sparkSession, *checks)
    flagged_df = suspect_df.drop("reason").unionByName(outliers_df)
    return checkpoint(
        flagged_df.selectExpr("occurrence_id", "species", "1 AS suspect").distinct()
    )


def _category_sql(area_sql: str, limits: Mapping[str, int]) -> str:
    return f"CASE {' '.join(f'WHEN {area_sql} < {limit} THEN {category!r}' for category, limit in limits.items())} END"
