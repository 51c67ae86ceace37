"""Column expressions for spatial binning and derived grid cell attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_DEGREES = 5

# Continent bounding boxes as (name, south, north, west, east), with inclusive bounds, matched
# against a cell's south-west corner. The boxes overlap, and the first match wins.
CONTINENT_BOXES = (
    ("North America", 15, 75, -170, -50),
    ("South America", -60, 15, -85, -30),
    ("Europe", 35, 75, -15, 45),
    ("Africa", -40, 40, -20, 55),
    ("Asia", 0, 80, 25, 180),
    ("Oceania", -55, -5, 110, 180),
)
ANTARCTICA_LATITUDE_THRESHOLD = -60
CONTINENTS = (*(box[0] for box in CONTINENT_BOXES), "Antarctica", "Other")


def grid_bin(coordinate_col: str, degrees: int = CELL_DEGREES) -> Column:
    """Round a coordinate down to its cell's lower bound, e.g. -0.1 falls in bin -5."""
    return F.expr(f"CAST(floor({coordinate_col} / {degrees}) * {degrees} AS INT)")


def cell_bins(degrees: int = CELL_DEGREES) -> dict[str, Column]:
    """Return the ``lat_bin`` and ``lon_bin`` expressions for a row's coordinates."""
    return {
        "lat_bin": grid_bin("latitude", degrees),
        "lon_bin": grid_bin("longitude", degrees),
    }


def fine_grid_indexes() -> dict[str, Column]:
    """Return the ``lat_index`` and ``lon_index`` expressions for the 0.01-degree grid."""
    return {
        "lat_index": F.expr("floor(latitude * 100)"),
        "lon_index": F.expr("floor(longitude * 100)"),
    }


def grid_cell() -> Column:
    """Return the cell id, such as ``-5_10``, or null if either bin is null."""
    return F.expr("concat(lat_bin, '_', lon_bin)")


def grid_label() -> Column:
    """Return a human-readable cell label, such as ``5S / 10E``."""
    return F.expr(
        "format_string('%s%s / %s%s', abs(lat_bin), if(lat_bin < 0, 'S', 'N'),"
        " abs(lon_bin), if(lon_bin < 0, 'W', 'E'))"
    )


def hemisphere(lat_col: str) -> Column:
    """Return ``Northern`` or ``Southern``. The equator counts as northern."""
    return F.expr(f"if({lat_col} >= 0, 'Northern', 'Southern')")


def continent(antarctica: bool = True) -> Column:
    """Map a cell to a continent by bounding box, defaulting to ``Other``."""
    branches = [
        f"WHEN lat_bin BETWEEN {south} AND {north} AND lon_bin BETWEEN {west} AND {east}"
        f" THEN '{name}'"
        for name, south, north, west, east in CONTINENT_BOXES
    ]
    if antarctica:
        branches.append(
            f"WHEN lat_bin < {ANTARCTICA_LATITUDE_THRESHOLD} THEN 'Antarctica'"
        )
    return F.expr(f"CASE {' '.join(branches)} ELSE 'Other' END")


def explode_regions() -> Column:
    """Explode each row into two: one for its continent and one for ``World``."""
    return F.expr("explode(array(continent, 'World'))")


def has_valid_coordinates() -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return F.expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def in_degree_grid() -> Column:
    """Check whether a row's coordinates fall within the 180 x 360 one-degree grid."""
    return F.expr(
        "latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180"
    )
