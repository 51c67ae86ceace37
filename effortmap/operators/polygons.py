"""Point-in-polygon lookup by ray casting (even-odd rule), using an index of one-degree tiles.

A point is inside a ring if an eastward ray from it crosses an odd number of edges. Crossings of
edges entirely east of a tile are precomputed in the index. Each point is then tested only against
the few edges that intersect its tile, and against none if the tile is fully inside or outside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortmap.operators.joins import join_lookup

_VALID_RING_SQL = """size(ring) >= 3 AND forall(ring, corner ->
    abs(corner.lon) < double('inf') AND abs(corner.lat) < double('inf'))"""

# Test the ray against each local edge, correcting the parity for each endpoint east of the tile:
# it starts a chain of eastern edges that the ray crosses on only one side of that latitude.
_FIRST_CONTAINING_SHAPE_SQL = """get(filter(_shapes, shape -> aggregate(shape.edges, shape.odd, (odd, e) ->
        odd != ((e.y0 <= latitude AND latitude < e.y1
                 AND longitude < e.x0 + (latitude - e.y0) * e.slope)
                != ((latitude < e.east_end0) != (latitude < e.east_end1))))), 0).label"""


def locate_points(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add the containing ``shape`` to points with a finite ``latitude`` and ``longitude``.

    ``shape`` is a struct of all columns of ``shapes`` except ``ring``, or null if no shape contains
    the point. If several do, the struct that sorts first is used. Rings with fewer than three
    vertices, or with a null or non-finite vertex, are ignored.
    """
    tiled_points = points.selectExpr(
        "*", f"{_row('latitude')} AS _row", f"{_col('longitude')} AS _col"
    )
    joined = join_lookup(
        tiled_points, _build_tile_index(shapes), ["_row", "_col"], "left"
    )
    return joined.withColumn("shape", F.expr(_FIRST_CONTAINING_SHAPE_SQL)).drop(
        "_row", "_col", "_shapes"
    )


def _row(latitude: str) -> str:
    """Return SQL for the tile row. Rows and columns are clamped to keep the index size bounded."""
    return f"int(floor(least(greatest({latitude}, -91), 90)))"


def _col(longitude: str) -> str:
    return f"int(floor(least(greatest({longitude}, -181), 180)))"


def _split_edges_by_tile_row(shapes: DataFrame) -> DataFrame:
    """Return one record per edge and tile row, with the tile columns the edge spans in that row."""
    label_cols = ", ".join(name for name in shapes.columns if name != "ring")
    edges = shapes.filter(_VALID_RING_SQL).selectExpr(
        f"struct({label_cols}) AS label",
        """inline(transform(ring, (corner, i) ->
            struct(corner AS p, ring[(i + 1) % size(ring)] AS q)))""",
    )
    northward_edges = edges.selectExpr(
        "label",
        "if(p.lat <= q.lat, p.lon, q.lon) AS x0",
        "least(p.lat, q.lat) AS y0",
        "if(p.lat <= q.lat, q.lon, p.lon) AS x1",
        "greatest(p.lat, q.lat) AS y1",
        "coalesce(try_divide(x1 - x0, y1 - y0), 0) AS slope",
        f"{_row('y0')} AS row0",
        f"{_row('y1')} AS row1",
    )
    return northward_edges.selectExpr(
        "*", "explode(sequence(row0, row1)) AS _row"
    ).selectExpr(
        "*",
        f"{_col('if(_row = row0, x0, x0 + (_row - y0) * slope)')} AS col0",
        f"{_col('if(_row = row1, x1, x0 + (_row + 1 - y0) * slope)')} AS col1",
    )


def _build_tile_index(shapes: DataFrame) -> DataFrame:
    """Index shapes by tile, storing their local edges and the crossing parity of the rest."""
    boundary_tiles = (
        _split_edges_by_tile_row(shapes)
        .repartition("_row")
        .selectExpr("*", "explode(sequence(col0, col1)) AS _col")
        .groupBy("_row", "label", "_col")
        .agg(
            F.expr(
                """collect_list(struct(x0, y0, y1, slope,
                    if(_row = row0 AND col0 > _col, y0, double('-inf')) AS east_end0,
                    if(_row = row1 AND col1 > _col, y1, double('-inf')) AS east_end1)) AS edges"""
            ),
            F.expr(
                "count_if(row1 > _row AND least(col0, col1) = _col) AS leaving_north"
            ),
        )
    )
    westward_window = Window.partitionBy("_row", "label").orderBy(F.desc("_col"))
    with_crossings = boundary_tiles.withColumns(
        {
            "crossings": F.sum("leaving_north").over(westward_window),
            "next_coast": F.lead("_col").over(westward_window),
        }
    )
    # Scanline fill: after an odd number of crossings, tiles up to the next boundary are interior.
    filled_tiles = with_crossings.selectExpr(
        "*",
        "explode(sequence(if(crossings % 2 = 1, next_coast + 1, _col), _col)) AS tile",
    )
    return filled_tiles.groupBy("_row", F.expr("tile AS _col")).agg(
        F.expr("""sort_array(collect_list(struct(
                label,
                tile < _col OR (crossings - leaving_north) % 2 = 1 AS odd,
                if(tile < _col, array(), edges) AS edges))) AS _shapes""")
    )
