"""Profiling of raw records: field completeness, unaccepted values and orphan keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.text import country_code, coalesce_unknown
from effortmap.sources.schemas import RECORD_COLUMNS, RECORD_FIELDS

# Accepted values for the record fields that have a controlled vocabulary.
VOCABULARIES = {
    "basis_of_record": (
        "HUMAN_OBSERVATION",
        "MACHINE_OBSERVATION",
        "PRESERVED_SPECIMEN",
        "MATERIAL_SAMPLE",
        "OCCURRENCE",
    ),
    "occurrence_status": ("PRESENT", "ABSENT"),
}


def profile_field_completeness(records: DataFrame) -> DataFrame:
    """Count null and blank values per publisher and record field."""
    count_exprs = []
    for column, data_type, _ in RECORD_FIELDS:
        value_sql = f"nanvl({column}, NULL)" if data_type == "double" else column
        blanks_sql = f"count_if(trim({column}) = '')" if data_type == "string" else "0L"
        count_exprs.append(
            F.expr(
                f"struct(count_if({value_sql} IS NULL) AS nulls, {blanks_sql} AS blanks) AS {column}"
            )
        )
    publisher_counts = records.groupBy(
        coalesce_unknown("institution_code").alias("publisher")
    ).agg(F.expr("count(*) AS row_count"), *count_exprs)
    field_counts = publisher_counts.unpivot(
        ["publisher", "row_count"], RECORD_COLUMNS, "column_name", "missing"
    )
    return field_counts.selectExpr(
        "publisher AS institution_code",
        "column_name",
        "row_count",
        "missing.nulls AS null_count",
        "missing.blanks AS blank_count",
        "(row_count - null_count - blank_count) / row_count AS filled_share",
    )


def find_unaccepted_values(
    records: DataFrame, vocabularies: Mapping[str, Sequence[str]] = VOCABULARIES
) -> DataFrame:
    """Return non-null values outside each field's vocabulary, with counts and an example ID."""
    unaccepted_exprs = {
        column: F.when(~F.col(column).isin(*accepted), F.col(column))
        for column, accepted in vocabularies.items()
    }
    invalid_rows = records.withColumns(unaccepted_exprs).dropna(
        how="all", subset=list(unaccepted_exprs)
    )
    unpivoted = invalid_rows.unpivot(
        ["occurrence_id", "institution_code"],
        list(unaccepted_exprs),
        "column_name",
        "bad_value",
    )
    return (
        unpivoted.filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT institution_code) AS institutions"),
            F.expr("min(occurrence_id) AS example_id"),
        )
    )


def find_orphan_keys(
    records: DataFrame, feed: DataFrame, taxa: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the species names, country codes and taxon keys missing from their lookup tables."""

    def unpivot_keys(df: DataFrame, **columns: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{name}', string({column})" for name, column in columns.items()
        )
        return df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (relationship, child_value)"
        )

    child_keys = (
        unpivot_keys(
            records.withColumn("code", country_code()),
            species="species",
            country="code",
        )
        .union(unpivot_keys(feed, feed_taxon="taxon_key"))
        .union(unpivot_keys(taxa, taxon_parent="parent_key"))
    )
    parent_keys = unpivot_keys(
        taxa, species="taxon_name", feed_taxon="taxon_key", taxon_parent="taxon_key"
    ).union(unpivot_keys(countries, country="country_code"))
    return (
        child_keys.filter("child_value IS NOT NULL")
        .groupBy("relationship", "child_value")
        .agg(F.expr("count(*) AS row_count"))
        .join(parent_keys, ["relationship", "child_value"], "anti")
    )
