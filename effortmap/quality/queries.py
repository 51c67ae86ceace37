"""Entry points that run the data quality reports on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effortmap.models.cleaning import read_clean_rows
from effortmap.quality import coordinates, duplicates, event_dates, profiles, rejects
from effortmap.sources.tables import read_table
from effortmap.sources.warehouse import Warehouse


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows excluded from silver, and count rows by publisher and outcome."""
    records = read_table(spark, data_dir, "occurrences")
    warehouse = Warehouse.private(spark)
    quarantine = warehouse.replace(
        rejects.QUARANTINE_TABLE, rejects.get_rejected_rows(records)
    )
    return rejects.count_outcomes(records, quarantine)


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate IDs in the raw data, and the fields that differ between their rows."""
    return rejects.find_duplicate_ids(read_table(spark, data_dir, "occurrences"))


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of each record field per publisher."""
    return profiles.profile_field_completeness(
        read_table(spark, data_dir, "occurrences")
    )


def accepted_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that are not in the controlled vocabularies."""
    return profiles.find_unaccepted_values(read_table(spark, data_dir, "occurrences"))


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names, codes and keys that are missing from their lookup tables."""
    table_names = ("occurrences", "occurrence_feed", "taxa", "countries")
    return profiles.find_orphan_keys(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def suspect_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clean rows whose coordinates are invalid, placeholders, or outliers for the species."""
    return coordinates.suspect_positions(read_clean_rows(spark, data_dir))


def duplicate_sighting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the records that describe the same sighting under different IDs."""
    return duplicates.find_duplicate_sightings(read_clean_rows(spark, data_dir))


def date_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts between the event date and the year, month and day fields per publisher."""
    return event_dates.count_date_conflicts(read_clean_rows(spark, data_dir))


def coordinate_precision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each publisher's coordinate precision, which limits the usable grid resolution."""
    return coordinates.precision_by_publisher(read_clean_rows(spark, data_dir))


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the coordinate swap or sign flip that moves a mislocated record into its country."""
    settlements = read_table(spark, data_dir, "settlements")
    return coordinates.propose_repairs(read_clean_rows(spark, data_dir), settlements)
