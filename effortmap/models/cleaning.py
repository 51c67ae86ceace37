"""Validate, deduplicate and normalise raw records through the bronze, silver and staging layers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effortmap.functions import grid, text
from effortmap.functions.numbers import nan_to_null
from effortmap.operators.dedup import top_n_per_key
from effortmap.session import YearRange, accepted_years
from effortmap.sources.schemas import RECORD_COLUMNS
from effortmap.sources.tables import has_reader_override, read_table

# Deduplication keeps the latest valid row per id, ordered by these columns.
VERSION_COLUMNS = ("year", "month", "ingested_at")
NEWEST_FIRST = tuple(f"{column} DESC" for column in VERSION_COLUMNS)
VERSION_SQL = f"struct({', '.join(VERSION_COLUMNS)})"

STAGING_QUERY = """
    SELECT occurrence_id, species, genus, family, taxon_order, taxon_class, kingdom,
           latitude, longitude, country_clean AS country, state_province,
           grid_cell, lat_bin, lon_bin, hemisphere, year, month, day, event_date,
           observer_key AS recorded_by, institution_code, basis_of_record, occurrence_status
    FROM (SELECT *, row_number() OVER newest_first AS place
          FROM {source}
          WINDOW newest_first AS (PARTITION BY occurrence_id ORDER BY year DESC, month DESC))
    WHERE place = 1
"""


def _quality_rules(years: YearRange) -> dict[str, str]:
    """Return the SQL predicates a record must satisfy, keyed by failure reason, in check order."""
    return {
        "no_latitude": "latitude > -1e9 AND latitude < 1e9",
        "no_longitude": "longitude > -1e9 AND longitude < 1e9",
        "no_species": "species IS NOT NULL",
        "no_year": "year IS NOT NULL",
        "bad_year": f"year BETWEEN {years.first} AND {years.last}",
        "bad_month": "month BETWEEN 1 AND 12",
    }


def passes_quality(years: YearRange) -> Column:
    """Combine all quality rules into one predicate that can be fully pushed down to the scan."""
    return F.expr(" AND ".join(_quality_rules(years).values()))


def first_failed_rule(years: YearRange) -> Column:
    """Return the name of the first quality rule a record fails, or null if it passes them all."""
    branches = (
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in _quality_rules(years).items()
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def bronze(raw: DataFrame) -> DataFrame:
    """Select the record columns and ingestion time, replacing NaN coordinates with null."""
    coordinates = {column: nan_to_null(column) for column in ("latitude", "longitude")}
    return raw.selectExpr(*RECORD_COLUMNS, "ingested_at").withColumns(coordinates)


def silver(
    records: DataFrame, years: YearRange | None = None, degrees: int = grid.CELL_DEGREES
) -> DataFrame:
    """Return the latest valid record per id, with its grid cell and normalised names.

    Bins are computed before the shuffle and string columns are derived after it, so a job that
    only needs the cell shuffles two small integers instead of the coordinates.
    """
    years = years or accepted_years(records.sparkSession)
    valid = records.filter(passes_quality(years)).withColumns(grid.cell_bins(degrees))
    latest = top_n_per_key(valid, ["occurrence_id"], NEWEST_FIRST)
    return _with_derived_labels(
        latest.selectExpr(*RECORD_COLUMNS, "lat_bin", "lon_bin")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep records that pass the quality rules and add silver columns, without deduplicating."""
    valid = records.filter(passes_quality(accepted_years(records.sparkSession)))
    return _with_derived_labels(valid.withColumns(grid.cell_bins()))


def enrich_where_valid(records: DataFrame) -> DataFrame:
    """Add silver columns to all records. Records that fail the quality rules get no grid cell."""
    is_valid = passes_quality(accepted_years(records.sparkSession))
    bins = {
        name: F.when(is_valid, bin_expr) for name, bin_expr in grid.cell_bins().items()
    }
    return _with_derived_labels(records.withColumns(bins))


def staging(silver_records: DataFrame) -> DataFrame:
    """Map silver columns to their warehouse names and keep at most one row per id."""
    return silver_records.sparkSession.sql(STAGING_QUERY, source=silver_records)


def read_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ``silver`` table if available, otherwise build it from ``occurrences``."""
    if has_reader_override(data_dir, "silver"):
        return read_table(spark, data_dir, "silver")
    return silver(read_table(spark, data_dir, "occurrences"))


def _with_derived_labels(binned: DataFrame) -> DataFrame:
    return binned.withColumns(
        {
            "grid_cell": grid.grid_cell(),
            "country_clean": text.country_clean(),
            "hemisphere": grid.hemisphere("latitude"),
            "observer_key": text.observer_key(),
        }
    )
