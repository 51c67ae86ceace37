"""Spherical distances, using unit vectors to avoid special cases at the poles and antimeridian."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def unit_vector(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    """Convert coordinates in degrees to a struct of ``x``, ``y`` and ``z`` on the unit sphere."""
    return F.expr(f"""struct(cos(radians({lat_col})) * cos(radians({lon_col})) AS x,
                   cos(radians({lat_col})) * sin(radians({lon_col})) AS y,
                   sin(radians({lat_col})) AS z)""")


def squared_chord_sql(left_col: str, right_col: str) -> str:
    """Return SQL for the squared Euclidean distance between two unit vectors."""
    return " + ".join(
        f"pow({left_col}.{axis} - {right_col}.{axis}, 2)" for axis in AXES
    )


def km_to_chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def min_great_circle_km(left_col: str, right_col: str) -> Column:
    """Return an aggregate for the minimum great-circle distance between two unit vector columns.

    Chord length alone loses precision for near-antipodal points, so the chord to the antipode is
    used as well.
    """
    to_antipode = " + ".join(
        f"pow({left_col}.{axis} + {right_col}.{axis}, 2)" for axis in AXES
    )
    half_angle = f"atan2(sqrt(min({squared_chord_sql(left_col, right_col)})), sqrt(max({to_antipode})))"
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * {half_angle}")
