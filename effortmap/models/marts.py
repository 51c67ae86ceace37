"""The star schema: three dimensions with unique keys, and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions import dates, grid
from effortmap.functions.text import surrogate_key
from effortmap.operators.dedup import mode_per_key
from effortmap.operators.tallies import count_by_grouping_sets
from effortmap.sources.schemas import TAXONOMY_COLUMNS

# The staging columns that each dimension is built from.
DIMENSIONS = {
    "dim_species": ("species", *TAXONOMY_COLUMNS),
    "dim_geography": ("lat_bin", "lon_bin", "country", "state_province"),
    "dim_date": ("year", "month"),
}


def preaggregate_dimensions(staging: DataFrame) -> dict[str, DataFrame]:
    """Pre-aggregate each dimension's input in a single pass, for use in place of ``staging``."""
    return dict(zip(DIMENSIONS, count_by_grouping_sets(staging, *DIMENSIONS.values())))


def dim_species(staging: DataFrame) -> DataFrame:
    """Return one row per species, with the most frequent value for each higher taxonomic rank."""
    return to_species_dimension(
        mode_per_key(staging, ["species"], TAXONOMY_COLUMNS, _row_weight_sql(staging))
    )


def dim_geography(staging: DataFrame) -> DataFrame:
    """Return one row per grid cell, with its most frequent country and province."""
    keys = ["lat_bin", "lon_bin"]
    attributes = ["country", "state_province"]
    return to_geography_dimension(
        mode_per_key(staging, keys, attributes, _row_weight_sql(staging))
    )


def dim_date(staging: DataFrame) -> DataFrame:
    """Return one row per month that has observations."""
    months = staging.select("year", "month").distinct()
    return months.select(
        surrogate_key("year", "month").alias("date_key"),
        "year",
        "month",
        dates.month_name().alias("month_name"),
        dates.season().alias("season"),
        dates.decade().alias("decade"),
    )


def fact_observations(staging: DataFrame) -> DataFrame:
    """Return one row per occurrence. Surrogate keys are hashed from the row, avoiding joins."""
    return staging.select(
        "occurrence_id",
        surrogate_key("species").alias("species_key"),
        surrogate_key("grid_cell").alias("geo_key"),
        surrogate_key("year", "month").alias("date_key"),
        "recorded_by",
        "institution_code",
        "basis_of_record",
        "occurrence_status",
        "latitude",
        "longitude",
        "year",
        "month",
        F.expr("1 AS observation_count"),
    )


def to_species_dimension(taxonomies: DataFrame) -> DataFrame:
    """Convert species and taxonomy rows to the species dimension schema."""
    return taxonomies.select(
        surrogate_key("species").alias("species_key"), "species", *TAXONOMY_COLUMNS
    )


def to_geography_dimension(locations: DataFrame) -> DataFrame:
    """Convert rows of grid bins, country and province to the geography dimension schema."""
    return locations.withColumn("grid_cell", grid.grid_cell()).select(
        surrogate_key("grid_cell").alias("geo_key"),
        "grid_cell",
        "lat_bin",
        "lon_bin",
        "country",
        "state_province",
        grid.hemisphere("lat_bin").alias("hemisphere"),
        grid.continent().alias("continent"),
        grid.grid_label().alias("grid_label"),
    )


def _row_weight_sql(staging: DataFrame) -> str:
    return "tally" if "tally" in staging.columns else "1"
