"""Detect suspicious coordinates in records that pass the quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortmap.functions import grid
from effortmap.functions.text import country_code, publisher
from effortmap.operators.dedup import top_n_per_key
from effortmap.operators.joins import join_lookup
from effortmap.operators.lattice import with_cells_around
from effortmap.operators.lineage import spill
from effortmap.operators.medians import compute_exact_medians

_FINE_DECIMALS = 5
_POSITION = ("occurrence_id", "species", "latitude", "longitude")

# Fixes for common coordinate entry errors, in priority order: (name, latitude, longitude).
_REPAIRS = (
    ("swap", "longitude", "latitude"),
    ("negate_latitude", "-latitude", "longitude"),
    ("negate_longitude", "latitude", "-longitude"),
    ("negate_both", "-latitude", "-longitude"),
)


def suspect_positions(
    clean: DataFrame, min_rows: int = 20, spreads: float = 6.0
) -> DataFrame:
    """Return rows whose coordinates are out of range, at (0, 0), or latitude outliers.

    An outlier is more than ``spreads`` median absolute deviations (MAD, floored at one degree) from
    its species' median latitude. Only species with at least ``min_rows`` plausible rows are tested.
    """
    positions = spill(
        clean.select(*_POSITION, _implausibility_reason().alias("reason"))
    )
    plausible = positions.filter("reason IS NULL")
    outliers = _find_median_outliers(
        plausible, "latitude", "abs(latitude - median)", min_rows, spreads
    )
    flagged_outliers = outliers.withColumn("reason", F.lit("latitude_outlier"))
    return positions.filter("reason IS NOT NULL").unionByName(flagged_outliers)


def longitude_outliers(
    clean: DataFrame, min_rows: int = 20, spreads: float = 6.0
) -> DataFrame:
    """Return rows whose longitude is an outlier for their species, e.g. from a missing sign.

    Uses the same threshold as :func:`suspect_positions`, with the shortest angular distance. If a
    species is mostly closer to the antimeridian than to the prime meridian, its longitudes are
    unwrapped before taking the median. Rows out of range or at (0, 0) are excluded. ``clean`` is
    scanned twice, so pass a materialized table.
    """
    plausible = clean.filter(_implausibility_reason().isNull()).select(*_POSITION)
    date_line_flags = plausible.groupBy("species").agg(
        F.expr("2 * count_if(abs(longitude) > 90) > count(*) AS near_date_line")
    )
    unwrapped_lon = F.expr(
        "if(near_date_line AND longitude < 0, longitude + 360, longitude) AS east"
    )
    positions = spill(
        join_lookup(plausible, date_line_flags, ["species"]).select(
            *_POSITION, unwrapped_lon
        )
    )
    angular_distance_sql = "least(abs(east - median), 360 - abs(east - median))"
    return _find_median_outliers(
        positions, "east", angular_distance_sql, min_rows, spreads
    )


def precision_by_publisher(clean: DataFrame) -> DataFrame:
    """Count rows by publisher and coordinate precision, with ``decimals`` capped at 5.

    Rounded coordinates cluster on a few points of a fine grid. Those exactly ``on_cell_edge`` are
    assigned to the cell to the north or east, although half of them belong to the adjacent cell.
    """

    def is_rounded_sql(decimals: int) -> str:
        scale = 10**decimals
        return " AND ".join(
            f"rint({c} * {scale}) / {scale} = {c}" for c in ("latitude", "longitude")
        )

    when_clauses = " ".join(
        f"WHEN {is_rounded_sql(n)} THEN {n}" for n in range(_FINE_DECIMALS)
    )
    return (
        clean.groupBy(
            publisher(),
            F.expr(f"CASE {when_clauses} ELSE {_FINE_DECIMALS} END AS decimals"),
        )
        .agg(
            F.expr("count(*) AS observations"),
            F.expr(
                "count_if(latitude = lat_bin OR longitude = lon_bin) AS on_cell_edge"
            ),
        )
        .selectExpr(
            "*",
            "observations / sum(observations) OVER (PARTITION BY institution_code) AS share",
        )
    )


def propose_repairs(clean: DataFrame, settlements: DataFrame) -> DataFrame:
    """Propose corrections for coordinates that appear to be swapped or to have the wrong sign.

    A row is unmatched if neither its cell nor an adjacent one contains a settlement in its country.
    It is returned with the first repair that moves it into a cell that does, or omitted if none do.
    """
    join_keys = ["country", "lat_bin", "lon_bin"]
    settlement_cells = (
        settlements.filter(grid.in_degree_grid())
        .withColumns({**grid.cell_bins(), "country": F.col("country_code")})
        .select(*join_keys)
        .distinct()
    )
    nearby_cells = with_cells_around(settlement_cells, 1, grid.CELL_DEGREES)
    unmatched = join_lookup(
        clean.withColumns(
            {
                "country": country_code(),
                "lon_bin": F.expr("if(lon_bin = 180, -180, lon_bin)"),
            }
        ),
        nearby_cells.select("country", "around.lat_bin", "around.lon_bin").distinct(),
        join_keys,
        "anti",
    )
    repairs_sql = ", ".join(
        f"{n}, '{name}', {lat}, {lon}" for n, (name, lat, lon) in enumerate(_REPAIRS)
    )
    source_columns = ["occurrence_id", "country", "latitude", "longitude"]
    repair_columns = ["repair", "repaired_latitude", "repaired_longitude"]
    candidates = unmatched.selectExpr(
        *source_columns,
        f"stack({len(_REPAIRS)}, {repairs_sql}) AS (attempt, {', '.join(repair_columns)})",
    ).withColumns(
        {
            "lat_bin": grid.grid_bin(repair_columns[1]),
            "lon_bin": grid.grid_bin(repair_columns[2]),
        }
    )
    valid_repairs = join_lookup(candidates, settlement_cells, join_keys, "semi")
    return top_n_per_key(valid_repairs, ["occurrence_id"], ["attempt"]).select(
        *source_columns, *repair_columns
    )


def _implausibility_reason() -> Column:
    """Return the reason a row's coordinates are implausible, or null if they are plausible."""
    return F.when(~grid.has_valid_coordinates(), "off_globe").when(
        F.expr("latitude = 0 AND longitude = 0"), "zero_zero"
    )


def _find_median_outliers(
    positions: DataFrame,
    value_column: str,
    deviation_sql: str,
    min_rows: int,
    spreads: float,
) -> DataFrame:
    """Find per-species MAD outliers in ``value_column``. ``positions`` should be materialized."""
    medians = compute_exact_medians(positions, "species", value_column).filter(
        f"size >= {min_rows}"
    )
    deviations = join_lookup(positions, medians, ["species"]).selectExpr(
        *_POSITION, f"{deviation_sql} AS deviation"
    )
    mad_by_species = compute_exact_medians(deviations, "species", "deviation")
    return (
        join_lookup(
            deviations.filter(f"deviation > {spreads}"), mad_by_species, ["species"]
        )
        .filter(f"deviation > {spreads} * median")
        .select(*_POSITION)
    )
