"""Build small input tables. All names and values are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from effortmap.models.cleaning import silver
from effortmap.sources.schemas import TABLE_SCHEMAS

Row = dict[str, Any]

SUNDAY = datetime(2026, 6, 21, tzinfo=UTC)


def at(days: float = 0, **offset: float) -> datetime:
    """Return a timestamp relative to ``SUNDAY``, the start of the reference week."""
    return SUNDAY + timedelta(days=days, **offset)


def record(occurrence_id: object, **changes: Any) -> Row:
    """Build a valid occurrence record in grid cell 50_10; ``changes`` override the defaults."""
    return {
        "occurrence_id": str(occurrence_id),
        "species": "Avis una",
        "latitude": 51.5,
        "longitude": 11.5,
        "year": 2024,
        "month": 5,
        "day": 17,
        "recorded_by": "Ada",
        "ingested_at": at(-30),
        **changes,
    }


def make_message(message_id: int, occurrence_id: object = None, **changes: Any) -> Row:
    """Build a valid, on-time feed message. Higher IDs have later event and arrival times."""
    return {
        **record(f"m{message_id}" if occurrence_id is None else occurrence_id),
        "message_id": message_id,
        "last_interpreted": at(minutes=message_id),
        "received_at": at(minutes=message_id + 1),
        **changes,
    }


def page(page_id: int, results: list | None = None, **changes: Any) -> Row:
    """Build a valid page of ``results``. Higher IDs have later fetch times and larger offsets."""
    return {
        "page_id": page_id,
        "harvest_id": 1,
        "page_offset": 20 * page_id,
        "page_limit": 20,
        "http_status": 200,
        "fetched_at": at(minutes=page_id),
        "body": json.dumps({"results": results or []}),
        **changes,
    }


def shape(shape_id: int, vertices: Iterable[tuple], continent: str = "Europe") -> Row:
    """Build a land shape from (longitude, latitude) vertices."""
    ring = [{"lon": lon, "lat": lat} for lon, lat in vertices]
    return {"shape_id": shape_id, "continent": continent, "ring": ring}


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    """Return the vertices of a bounding box as a closed ring."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Row | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries; missing fields are null."""
    return spark.createDataFrame(_to_arrow(schema, rows))


def table(spark: SparkSession, name: str, rows: Iterable[Row | tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_dataframe(spark, TABLE_SCHEMAS[name], rows)


def clean(spark: SparkSession, records: Iterable[Row]) -> DataFrame:
    """Build the cleaned silver DataFrame from raw occurrence records."""
    return silver(table(spark, "occurrences", records))


def make_numbered_records(changes: Iterable[Row]) -> list[Row]:
    """Build one record with a sequential ID for each set of overrides."""
    return [
        record(occurrence_id, **overrides)
        for occurrence_id, overrides in enumerate(changes)
    ]


def write_tables(folder: Path, **tables: Iterable[Row | tuple]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_arrow(schema: str, rows: Iterable[Row | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
