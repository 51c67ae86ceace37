"""Reports on the raw rows excluded from silver: invalid rows and duplicates of an ID.

Duplicate IDs are rare, so both reports first find them using a few narrow columns, and only then
process the full records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.text import publisher
from effortmap.models.cleaning import NEWEST_FIRST, first_failed_rule, passes_quality
from effortmap.operators.joins import join_lookup
from effortmap.session import accepted_years
from effortmap.sources.schemas import RECORD_COLUMNS

QUARANTINE_TABLE = "audit.quarantine"


def get_rejected_rows(records: DataFrame) -> DataFrame:
    """Return every row excluded from silver, with the rejection reason in ``outcome``."""
    years = accepted_years(records.sparkSession)
    invalid_rows = records.withColumn("outcome", first_failed_rule(years)).filter(
        "outcome IS NOT NULL"
    )
    valid_rows = records.filter(passes_quality(years))
    duplicate_ids = (
        valid_rows.groupBy("occurrence_id").count().filter("count > 1").drop("count")
    )
    duplicate_rows = join_lookup(valid_rows, duplicate_ids, ["occurrence_id"], "semi")
    return invalid_rows.unionByName(
        _get_superseded_rows(duplicate_rows).withColumn("outcome", F.lit("duplicate"))
    )


def count_outcomes(records: DataFrame, rejected_rows: DataFrame) -> DataFrame:
    """Return each outcome's row count and share per publisher. Non-rejected rows are ``kept``."""
    baseline = records.selectExpr(
        "institution_code", "'kept' AS outcome", "1 AS change"
    )
    adjustments = rejected_rows.selectExpr(
        "institution_code", "stack(2, outcome, 1, 'kept', -1) AS (outcome, change)"
    )
    return (
        baseline.unionByName(adjustments)
        .groupBy(publisher(), "outcome")
        .agg(F.expr("sum(change) AS row_count"))
        .filter("row_count > 0")
        .selectExpr(
            "*",
            "row_count / sum(row_count) OVER (PARTITION BY institution_code) AS share",
        )
    )


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return the IDs with multiple rows, and the columns that differ between their versions."""
    duplicate_ids = (
        records.groupBy("occurrence_id")
        .agg(F.expr("count(*) AS row_count"))
        .filter("row_count > 1")
    )
    changed_columns_sql = ", ".join(
        f"if(min({column}) != max({column}) OR count({column}) NOT IN (0, count(*)),"
        f" '{column}', NULL)"
        for column in RECORD_COLUMNS[1:]
    )
    versions = join_lookup(records, duplicate_ids, ["occurrence_id"]).distinct()
    return versions.groupBy("occurrence_id", "row_count").agg(
        F.expr("count(*) AS versions"),
        F.expr("min(ingested_at) AS first_ingested"),
        F.expr("max(ingested_at) AS last_ingested"),
        F.expr(f"concat_ws(',', {changed_columns_sql}) AS changed_columns"),
    )


def _get_superseded_rows(df: DataFrame) -> DataFrame:
    """Return all rows except exactly one latest row per ID, even among exact duplicates.

    To limit skew, rows are first ranked within their input partition. Only each partition's latest
    row for an ID goes to a single task for the final ranking; the other rows stay distributed.
    """
    order_by = ", ".join(NEWEST_FIRST)

    def is_superseded_sql(salt: str) -> str:
        return f"row_number() OVER (PARTITION BY occurrence_id, {salt} ORDER BY {order_by}) > 1"

    return (
        df.withColumn("_heat", F.spark_partition_id())
        .withColumn("_lost", F.expr(is_superseded_sql("_heat")))
        .withColumn(
            "_lost", F.expr(f"_lost OR {is_superseded_sql('if(_lost, _heat, -1)')}")
        )
        .filter("_lost")
        .drop("_heat", "_lost")
    )
