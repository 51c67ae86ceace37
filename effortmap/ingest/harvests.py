"""Audits of harvested pages: dry-run load counts, coverage gaps and field profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.operators.dedup import select_rows_to_insert
from effortmap.operators.intervals import with_preceding_max
from effortmap.operators.lineage import checkpoint
from effortmap.sources.documents import DEFAULT_ID_FIELD, record_fields
from effortmap.sources.pages import RECORD_ORDER, page_ids, parse_element, split_pages

# Matches a valid JSON string. Captures all of an object key, but only the quotes of a value.
_JSON_STRING_BODY_PATTERN = (
    r"""(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"""
)
_JSON_KEY_OR_STRING_PATTERN = (
    rf'("{_JSON_STRING_BODY_PATTERN}"\s*+:)|("){_JSON_STRING_BODY_PATTERN}(")'
)

_JSON_TYPE = """CASE coalesce(left(value, 1), 'n')
    WHEN '' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
    WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def lost_pages(requests: DataFrame) -> DataFrame:
    """Return each harvest's offsets that have no valid page, with the largest requested limit."""
    offsets = requests.groupBy("harvest_id", "page_offset").agg(
        F.expr("any(good) AS answered"), F.expr("max(page_limit) AS page_limit")
    )
    return offsets.filter("NOT answered").drop("answered")


def count_load_outcomes(
    pages: DataFrame, stored: DataFrame, id_field: str = DEFAULT_ID_FIELD
) -> DataFrame:
    """Count per harvest the records that one load of all pages would insert, skip and fail on."""
    parsed = checkpoint(page_ids(pages, id_field))
    ids = parsed.selectExpr(
        "harvest_id",
        "fetched_at",
        "page_id",
        "posexplode(ids) AS (position, occurrence_id)",
    ).filter("occurrence_id IS NOT NULL")
    inserted = select_rows_to_insert(ids, stored, ["occurrence_id"], RECORD_ORDER)
    events = (
        parsed.selectExpr(
            "harvest_id", "size(ids) AS records", "size(array_compact(ids)) AS with_id"
        )
        .unionByName(
            inserted.select("harvest_id", "occurrence_id"), allowMissingColumns=True
        )
        .unionByName(lost_pages(parsed), allowMissingColumns=True)
    )
    return events.groupBy("harvest_id").agg(
        F.expr("count(records) AS requests"),
        F.expr("count(occurrence_id) AS inserted"),
        F.expr("sum(with_id) - count(occurrence_id) AS skipped"),
        F.expr("sum(records - with_id) AS failed_records"),
        F.expr("count(page_offset) AS lost_pages"),
        F.expr("sum(records - with_id) + coalesce(sum(page_limit), 0) AS failed"),
    )


def find_gaps(pages: DataFrame) -> DataFrame:
    """Return the maximal offset ranges of each harvest that no valid page covers.

    Offsets are scanned in order with a running maximum of the valid pages' end offsets. All
    requests in a gap share that maximum, which is the gap's start. The first valid page among
    them marks the gap's end.
    """
    requests = checkpoint(
        split_pages(pages).selectExpr(
            "harvest_id",
            "bigint(page_offset) AS start",
            "start + page_limit AS end",
            "good",
        )
    )
    # Add a valid sentinel page just past the end of each harvest to close any trailing gap.
    sentinels = requests.groupBy("harvest_id").agg(
        F.expr("max(end) AS start"),
        F.expr("max(greatest(start, end)) + 1 AS end"),
        F.expr("true AS good"),
    )
    offsets = (
        requests.unionByName(sentinels)
        .groupBy("harvest_id", "start")
        .agg(
            F.expr("max(end) FILTER (WHERE good AND end > start) AS covers_to"),
            F.expr("count_if(NOT good) AS failures"),
        )
    )
    coverage = with_preceding_max(
        offsets, "harvest_id", "start", "covers_to", "covered"
    )
    return (
        coverage.withColumn("gap_start", F.expr("greatest(covered, 0)"))
        .filter("start >= gap_start")
        .groupBy("harvest_id", "gap_start")
        .agg(
            F.expr("min(start) FILTER (WHERE covers_to IS NOT NULL) AS gap_end"),
            F.expr("sum(if(covers_to IS NULL, failures, 0)) AS failed_requests"),
        )
        .filter("gap_end > gap_start")
    )


def profile_fields(pages: DataFrame, id_field: str = DEFAULT_ID_FIELD) -> DataFrame:
    """Profile the record fields and JSON types in valid pages, flagging the fields that are loaded.

    String values are blanked before parsing, so that a value's first character identifies its type.
    """
    blanked = pages.withColumn(
        "body", F.regexp_replace("body", _JSON_KEY_OR_STRING_PATTERN, "$1$2$3")
    )
    # JSON allows duplicate keys. Only the rare records that have them need a distinct count.
    has_dup_keys = "size(array_distinct(map_keys(record))) < size(record)"
    field_values = (
        split_pages(blanked)
        .selectExpr(
            "page_id", "fetched_at", "posexplode(elements) AS (position, record)"
        )
        .withColumn("record", parse_element(F.col("record"), "map<string, string>"))
        .withColumn(
            "identity", F.expr(f"if({has_dup_keys}, page_id || ' ' || position, NULL)")
        )
        .selectExpr("fetched_at", "identity", "explode(record) AS (field, value)")
    )
    profile = field_values.groupBy("field", F.expr(f"{_JSON_TYPE} AS json_type")).agg(
        F.expr("count_if(identity IS NULL) + count(DISTINCT identity) AS records"),
        F.expr("min(fetched_at) AS first_seen"),
        F.expr("max(fetched_at) AS last_seen"),
    )
    loaded_fields = [field.json_name for field in record_fields(id_field)]
    return profile.withColumn("kept", F.col("field").isin(loaded_fields))
