"""Land responses from the paginated search API and parse their records.

A landing directory contains JSON Lines files with one line per request. The response is stored as
raw text in ``body``, because it may be an error page or be truncated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from effortmap.sources.documents import (
    DEFAULT_ID_FIELD,
    STRICT_JSON_OPTIONS,
    record_columns,
    record_fields,
    record_type,
    quote_numbers_in_text_fields,
)
from effortmap.sources.schemas import TABLE_SCHEMAS, RecordField

RECORD_ORDER = ("fetched_at", "page_id", "position")

_LANDING_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "mode": "FAILFAST",
}

# Randomly generated at runtime, so it cannot collide with a key in a landed response body.
_SENTINEL = f"seal_{uuid.uuid4().hex}"


def land_pages(pages: DataFrame, folder: str) -> None:
    """Append pages to a landing directory."""
    pages.write.options(**_LANDING_OPTIONS).json(folder, mode="append")


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all pages in a landing directory."""
    reader = spark.read.schema(TABLE_SCHEMAS["harvest_pages"])
    return reader.options(**_LANDING_OPTIONS).json(folder)


def stream_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream pages from a landing directory as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["harvest_pages"])
    return reader.options(**_LANDING_OPTIONS).json(folder)


def split_pages(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with a ``good`` flag and an ``elements`` array for :func:`parse_element`.

    A page is ``good`` if it has HTTP status 200 and its body is exactly one complete JSON object.
    ``elements`` is empty for invalid pages and for valid pages without a ``results`` array.
    """
    # Spark's parser ignores anything after the first JSON value. Append a sentinel element to
    # detect both trailing text and truncation.
    prefix = F.lit(f'{{"{_SENTINEL}":[')
    suffix = F.lit(f',{{"{_SENTINEL}":true}}]}}')
    envelope = F.when(
        F.col("http_status") == 200,
        F.concat(prefix, _mask_escapes(F.col("body")), suffix),
    )
    # Ignore a parse error if its only cause is that results is not an array.
    is_well_formed = (
        F.col("page.error").isNull() | _parse_envelope(envelope, "")["error"].isNull()
    )
    parts = F.col(f"page.{_SENTINEL}")
    is_complete = (
        (F.size(parts) == 2) & F.get(parts, 0).isNotNull() & F.get(parts, 1)[_SENTINEL]
    )
    # Explode a single-element array to stop the optimiser from inlining the parse at each use.
    return (
        pages.withColumn(
            "page",
            F.explode(F.array(_parse_envelope(envelope, "results array<string>,"))),
        )
        .withColumn("good", F.coalesce(is_complete & is_well_formed, F.lit(False)))
        .withColumn(
            "elements",
            F.coalesce(F.when(F.col("good"), parts[0]["results"]), F.array()),
        )
        .drop("body", "page")
    )


def parse_element(element: Column, data_type: StructType | str) -> Column:
    """Parse a page element into a struct or map. Anything but a JSON object yields no values."""
    unmasked = F.replace(element, F.lit("\\\\"), F.lit("\\"))
    return F.from_json(
        F.when(element.startswith("{"), unmasked), data_type, STRICT_JSON_OPTIONS
    )


def page_ids(pages: DataFrame, id_field: str = DEFAULT_ID_FIELD) -> DataFrame:
    """Replace ``body`` with a ``good`` flag and an array of record ``ids`` (null where missing)."""
    fields = record_fields(id_field)[:1]
    ids = F.transform(
        "elements",
        lambda element: parse_element(element, record_type(fields))[id_field],
    )
    return (
        _split_pages_for_fields(pages, fields).withColumn("ids", ids).drop("elements")
    )


def page_records(pages: DataFrame, id_field: str = DEFAULT_ID_FIELD) -> DataFrame:
    """Explode pages into one row per record.

    Each row has the request metadata, ``good``, ``position`` and the typed record columns. A page
    without records still produces one row, with a null position.
    """
    fields = record_fields(id_field)
    return (
        _split_pages_for_fields(pages, fields)
        .selectExpr(
            "* EXCEPT (elements)", "posexplode_outer(elements) AS (position, record)"
        )
        .withColumn("record", parse_element(F.col("record"), record_type(fields)))
        .withColumns(record_columns("record", fields))
        .drop("record")
    )


def _split_pages_for_fields(
    pages: DataFrame, fields: tuple[RecordField, ...]
) -> DataFrame:
    return split_pages(
        pages.withColumn("body", quote_numbers_in_text_fields(F.col("body"), fields))
    )


def _mask_escapes(body: Column) -> Column:
    """Mask escaped quotes and backslashes so they stay escaped after one JSON parse.

    Splitting a page returns raw JSON for object elements but unescaped content for strings. With
    masking, a JSON-encoded record inside a string has no literal quotes after the split, so it
    cannot be mistaken for an actual record.
    """
    for character in ("\\", '"'):
        body = F.replace(
            body, F.lit(f"\\{character}"), F.lit(f"\\u{ord(character):04x}")
        )
    return F.regexp_replace(body, r"\\u00(?:22|5[cC])", r"\\$0")


def _parse_envelope(envelope: Column, fields_ddl: str) -> Column:
    """Parse the given fields from a sentinel-wrapped body, capturing corrupt input in ``error``."""
    schema = (
        f"{_SENTINEL} array<struct<{fields_ddl} {_SENTINEL} boolean>>, error string"
    )
    return F.from_json(
        envelope, schema, {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    )
