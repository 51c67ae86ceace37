"""Spatial joins of records and grid cells with land polygons and settlements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import grid
from effortmap.functions.sphere import EARTH_RADIUS_KM
from effortmap.operators.lineage import checkpoint
from effortmap.operators.nearest import compute_nearest_distances
from effortmap.operators.polygons import locate_points
from effortmap.spatial.degree_grid import (
    CELL_KEYS,
    count_by_degree_cell,
    with_chebyshev_distance,
)

_CONTINENT_BY_SHAPE_SQL = "coalesce(shape.continent, 'Other')"


def assign_continents_by_outline(clean_df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Assign each record its containing polygon and continent, breaking ties by lowest shape id."""
    return _locate_on_land(clean_df, shapes).selectExpr(
        "occurrence_id", "shape.shape_id", f"{_CONTINENT_BY_SHAPE_SQL} AS continent"
    )


def audit_continent_boxes(clean_df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Count records and cells for each pair of bounding-box continent and polygon continent."""
    return (
        _locate_on_land(clean_df, shapes)
        .groupBy(*CELL_KEYS, F.expr(f"{_CONTINENT_BY_SHAPE_SQL} AS polygon_continent"))
        .count()
        .groupBy(grid.continent().alias("box_continent"), "polygon_continent")
        .agg(F.expr("sum(count) AS observations"), F.expr("count(*) AS grid_cells"))
        .selectExpr(
            "*",
            "observations / sum(observations) OVER (PARTITION BY box_continent) AS share_of_box",
            "box_continent = polygon_continent AS agrees",
        )
    )


def find_land_cells(shapes: DataFrame) -> DataFrame:
    """Return the one-degree cells whose centre is on land, with their continent."""
    centres = shapes.sparkSession.range(180 * 360).selectExpr(
        "int(id div 360) - 90 AS lat_bin",
        "int(id % 360) - 180 AS lon_bin",
        "lat_bin + 0.5D AS latitude",
        "lon_bin + 0.5D AS longitude",
    )
    return (
        _locate_on_land(centres, shapes).select(*CELL_KEYS, "shape.continent").dropna()
    )


def compute_land_per_grid_cell(shapes: DataFrame) -> DataFrame:
    """Compute ``land_share`` and ``land_km2`` for each grid cell with land (at most 2,592)."""
    area_factor_sql = "sin(radians(lat_bin + 1)) - sin(radians(lat_bin))"
    return (
        find_land_cells(shapes)
        .withColumn(
            "km2",
            F.expr(
                f"bigint(rint({EARTH_RADIUS_KM**2}D * radians(1) * ({area_factor_sql})))"
            ),
        )
        .groupBy(*(grid.grid_bin(axis).alias(axis) for axis in CELL_KEYS))
        .agg(
            F.expr(f"count(*) / {grid.CELL_DEGREES**2} AS land_share"),
            F.expr("sum(km2) AS land_km2"),
        )
    )


def rank_by_land_density(clean_df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Rank all grid cells with land, sampled or not, by observations per unit of land area.

    Raw counts make polar and coastal cells look undersampled just because they have little land.
    ``effort_ratio`` is 1 for a cell whose share of the observations equals its share of the land.
    """
    counts = clean_df.filter(grid.in_degree_grid()).groupBy(*CELL_KEYS).count()
    cells = compute_land_per_grid_cell(shapes).join(counts, CELL_KEYS, "left")
    return cells.select(
        grid.grid_cell().alias("grid_cell"),
        "land_km2",
        F.expr("coalesce(count, 0) AS observations"),
        F.expr("1000 * observations / land_km2 AS obs_per_1000_km2"),
    ).selectExpr(
        "*",
        "try_divide(observations / land_km2, sum(observations) OVER () / sum(land_km2) OVER ())"
        " AS effort_ratio",
        "bigint(rank() OVER (ORDER BY obs_per_1000_km2)) AS undersampled_rank",
    )


def compute_coverage_gaps(clean_df: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return every one-degree land cell with its distance in cells to the nearest sampled cell."""
    sampled = checkpoint(count_by_degree_cell(clean_df))
    land_cells = (
        find_land_cells(shapes)
        .join(F.broadcast(sampled), CELL_KEYS, "left")
        .fillna({"observations": 0})
    )
    return with_chebyshev_distance(land_cells, sampled, "steps_to_data")


def compute_settlement_distances(
    clean_df: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Aggregate each record's distance to its nearest settlement by grid cell."""
    points, sites = (
        df.filter(grid.has_valid_coordinates()) for df in (clean_df, settlements)
    )
    distances = compute_nearest_distances(
        points, ["occurrence_id", "grid_cell"], sites, "km"
    )
    return distances.groupBy("grid_cell").agg(
        F.expr("count(*) AS observations"),
        F.expr("avg(km) AS mean_km"),
        F.expr("max(km) AS max_km"),
        F.expr("count_if(km <= 10) AS within_10_km"),
    )


def _locate_on_land(points: DataFrame, shapes: DataFrame) -> DataFrame:
    return locate_points(points, shapes.select("shape_id", "continent", "ring"))
