"""Convex hull areas of grid cells, computed without collecting every cell of a key."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_hull_areas(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the convex hull ``area`` of each key's unit squares at integer ``x``, ``y``.

    Only the two outermost cells of a grid row affect the hull. Each row is pre-aggregated to
    those, so a key collects one entry per grid row regardless of how many cells it has.
    """

    def area_under_hull(y: np.ndarray, x: np.ndarray) -> float:
        """Return the area under the upper hull of the strips of height x from y to y + 1."""
        y = np.column_stack([y, y + 1]).ravel()
        x = np.repeat(x, 2)
        vertices: list[tuple[int, int]] = []
        for y2, x2 in zip(y.tolist(), x.tolist()):
            if vertices and vertices[-1][0] == y2:
                x2 = max(x2, vertices.pop()[1])
            while len(vertices) > 1:
                (y0, x0), (y1, x1) = vertices[-2:]
                if (x1 - x0) * (y2 - y0) > (x2 - x0) * (y1 - y0):
                    break
                vertices.pop()
            vertices.append((y2, x2))
        y, x = np.transpose(vertices)
        return float(np.dot(np.diff(y), x[1:] + x[:-1]) / 2)

    def hull_area(
        y_arrays: pd.Series, west_arrays: pd.Series, east_arrays: pd.Series
    ) -> pd.Series:
        return pd.Series(
            area_under_hull(y, east + 1) + area_under_hull(y, -west)
            for y, west, east in zip(y_arrays, west_arrays, east_arrays)
        )

    row_bounds = (
        cells.groupBy(*keys, "y")
        .agg(F.expr("min(x) AS west"), F.expr("max(x) AS east"))
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(y, west, east))) AS rows"))
    )
    area_udf = F.pandas_udf(hull_area, "double")
    return row_bounds.select(
        *keys, area_udf("rows.y", "rows.west", "rows.east").alias("area")
    )
