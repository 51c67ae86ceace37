"""Single-linkage clustering of points within a given radius, without comparing all pairs.

Space is divided into cubes small enough that all points in a cube are within the radius of each
other. Two nearby cubes are linked if at least one pair of their points is within the radius.
Usually one sample point per cube confirms the link, or the cubes' bounding boxes rule it out. The
few remaining cubes are subdivided until every pair is resolved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.sphere import (
    AXES,
    km_to_chord_length,
    squared_chord_sql,
    unit_vector,
)
from effortmap.operators.components import connected_components
from effortmap.operators.joins import join_lookup
from effortmap.operators.lattice import find_nearby_pairs
from effortmap.operators.lineage import materialize_with_metrics, spill

_CUBES_PER_RADIUS = 1.75
_SPLITS_PER_AXIS = 4
_SMALL_BOX_THRESHOLD = 16


def cluster_by_proximity(points: DataFrame, key: str, radius_km: float) -> DataFrame:
    """Add a ``cluster`` ID to rows with a string ``key``, ``latitude`` and ``longitude``.

    Rows share a cluster if they have the same key and are connected by a path of hops of at most
    ``radius_km`` each. ``points`` is read several times, so pass a materialized table.
    """
    max_chord = km_to_chord_length(radius_km)
    cube_size = max_chord / _CUBES_PER_RADIUS
    binned = (
        points.withColumn("point", unit_vector())
        .withColumns(
            {axis: F.expr(f"floor(point.{axis} / {cube_size}D)") for axis in AXES}
        )
        .withColumn("node", F.expr(f"concat_ws(' ', {key}, x, y, z)"))
    )
    components = connected_components(
        _find_linked_cubes(binned, key, cube_size, max_chord)
    )
    return join_lookup(binned, components, ["node"], "left").selectExpr(
        *points.columns, "coalesce(component, node) AS cluster"
    )


def _find_linked_cubes(
    binned: DataFrame, key: str, cube_size: float, max_chord: float
) -> DataFrame:
    """Return the cube pairs ``(a, b)`` linked by two points at most ``max_chord`` apart."""
    points = binned.selectExpr(key, *AXES, "node", "node AS box", "point").distinct()
    cubes = _compute_bounding_boxes(points, key, *AXES)
    pairs = find_nearby_pairs(cubes, cubes, AXES, 2, [key]).filter("a.node < b.node")
    edge_dfs = []
    while True:
        classified, metrics = materialize_with_metrics(
            _classify_box_pairs(pairs, max_chord), spill, doubts="count_if(NOT linked)"
        )
        edge_dfs.append(classified.filter("linked").select("node_a", "node_b"))
        if not metrics["doubts"]:
            return reduce(DataFrame.unionByName, edge_dfs).toDF("a", "b")
        unresolved_pairs = classified.join(edge_dfs[-1], ["node_a", "node_b"], "anti")
        cube_size /= _SPLITS_PER_AXIS
        points = spill(_subdivide_boxes(points, unresolved_pairs, cube_size))
        child_boxes = _compute_bounding_boxes(points, "parent").selectExpr(
            "parent", "struct(*) AS part"
        )
        pairs = (
            unresolved_pairs.select("box_a", "box_b")
            .join(child_boxes.toDF("box_a", "a"), "box_a")
            .join(child_boxes.toDF("box_b", "b"), "box_b")
        )


def _compute_bounding_boxes(points: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return the point count, a sample point and the bounds on each axis for every box."""
    bound_exprs = [
        F.expr(f"{agg}(point.{axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    ]
    return points.groupBy("node", "box", *extra_group_cols).agg(
        F.expr("count(*) AS points"), F.expr("min(point) AS sample"), *bound_exprs
    )


def _classify_box_pairs(pairs: DataFrame, max_chord: float) -> DataFrame:
    """Drop box pairs over ``max_chord`` apart, and flag those whose sample points are within it."""
    min_squared_distance = " + ".join(
        f"pow(greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0), 2)"
        for axis in AXES
    )
    return pairs.filter(f"{min_squared_distance} <= {max_chord**2}D").selectExpr(
        *(
            f"{side}.{name} AS {name}_{side}"
            for side in "ab"
            for name in ("node", "box", "points")
        ),
        f"{squared_chord_sql('a.sample', 'b.sample')} <= {max_chord**2}D AS linked",
    )


def _subdivide_boxes(
    points: DataFrame, unresolved_pairs: DataFrame, cube_size: float
) -> DataFrame:
    """Reassign points in unresolved boxes to child boxes, one per point if a box has only a few."""
    unresolved_boxes = unresolved_pairs.selectExpr(
        "stack(2, box_a, points_a, box_b, points_b) AS (box, points)"
    ).distinct()
    child_coords = ", ".join(
        f"rint(point.{axis} / {cube_size}D - 0.5)" for axis in AXES
    )
    return join_lookup(points, unresolved_boxes, ["box"]).selectExpr(
        "node",
        "box AS parent",
        f"""if(points <= {_SMALL_BOX_THRESHOLD},
               concat_ws(' ', box, point.x, point.y, point.z),
               concat_ws(' ', box, {child_coords})) AS box""",
        "point",
    )
