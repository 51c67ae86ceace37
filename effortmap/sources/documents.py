"""Field selection and type coercion for JSON occurrence records."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from effortmap.functions.numbers import json_double, json_int
from effortmap.sources.schemas import RECORD_COLUMNS, RECORD_FIELDS, RecordField

DEFAULT_ID_FIELD = RECORD_FIELDS[0].json_name
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_COERCIONS = {"string": F.expr, "double": json_double, "int": json_int}


def record_fields(id_field: str = DEFAULT_ID_FIELD) -> tuple[RecordField, ...]:
    """Return the fields to extract. The first is the ID, read from the JSON field ``id_field``."""
    return (RECORD_FIELDS[0]._replace(json_name=id_field), *RECORD_FIELDS[1:])


def quote_numbers_in_text_fields(
    json_text: Column, fields: tuple[RecordField, ...]
) -> Column:
    """Quote JSON numbers that appear in string-typed fields.

    Otherwise the parser would normalise them, making IDs such as 1.10 and 1.1 collide.
    """
    names_pattern = "|".join(
        re.escape(field.json_name) for field in fields if field.data_type == "string"
    )
    field_pattern = (
        rf'([{{,]\s*+"(?:{names_pattern})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})'
    )
    return F.regexp_replace(json_text, field_pattern, '$1"$2"')


def record_type(fields: tuple[RecordField, ...]) -> StructType:
    """Build the parsing schema. Numeric fields use VARIANT to distinguish 12.7 from "12.7"."""
    string_type = StringType()
    variant_type = VariantType()
    types = {
        field.json_name: string_type if field.data_type == "string" else variant_type
        for field in fields
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def record_columns(
    record_col: str, fields: tuple[RecordField, ...]
) -> dict[str, Column]:
    """Return the typed columns of a parsed record. Values that cannot be coerced become null."""
    return {
        f.column: _COERCIONS[f.data_type](f"{record_col}.`{f.json_name}`")
        for f in fields
    }


def read_documents(
    spark: SparkSession, path: str, id_field: str = DEFAULT_ID_FIELD
) -> DataFrame:
    """Read a document store's JSON Lines export as raw records with an ingestion timestamp.

    Exports are expected to be complete, so a line without an ID fails the job.
    """
    fields = record_fields(id_field)
    lines = spark.read.text(path).filter("trim(value) != ''")
    json_text = quote_numbers_in_text_fields(F.col("value"), fields)
    parsed = lines.withColumn(
        "record", F.from_json(json_text, record_type(fields), STRICT_JSON_OPTIONS)
    )
    missing_id_error = F.raise_error(
        F.concat(F.lit(f"a document has no {id_field}: "), "value")
    )
    return (
        parsed.withColumns(record_columns("record", fields))
        .withColumn("occurrence_id", F.coalesce("occurrence_id", missing_id_error))
        .selectExpr(*RECORD_COLUMNS, "current_timestamp() AS ingested_at")
    )
