"""Read the input tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from effortmap.sources.schemas import TABLE_SCHEMAS


class DataFolder(str):
    """A data directory path with per-table reader overrides."""

    readers: Mapping[str, Callable[[], DataFrame]]

    def __new__(cls, path: str, **readers: Callable[[], DataFrame]) -> DataFolder:
        folder = super().__new__(cls, path)
        folder.readers = readers
        return folder


def has_reader_override(data_dir: str, table_name: str) -> bool:
    """Return whether ``data_dir`` overrides the reader for a table."""
    return isinstance(data_dir, DataFolder) and table_name in data_dir.readers


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet`` with its declared schema.

    A reader override on ``data_dir`` takes precedence.
    """
    if has_reader_override(data_dir, table_name):
        return data_dir.readers[table_name]()
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from any path using an input table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>))").limit(0)
