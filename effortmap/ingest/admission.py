"""Eligibility rules for the raw store, and the minimum volume check for a rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortmap.operators.dedup import top_n_per_key
from effortmap.sources.schemas import RECORD_COLUMNS

BIRD_CLASS_KEY = 212
MINIMUM_RECORDS = 90_000


class InsufficientRecordsError(RuntimeError):
    """Raised when the raw store has too few records to rebuild the warehouse."""


def is_eligible(class_key: int = BIRD_CLASS_KEY, status: str = "PRESENT") -> Column:
    """Return a predicate for messages with the given class and status and usable coordinates."""
    has_coordinates = (
        "nanvl(latitude, NULL) IS NOT NULL AND nanvl(longitude, NULL) IS NOT NULL"
    )
    is_in_scope = (F.col("class_key") == class_key) & (
        F.col("occurrence_status") == status
    )
    return is_in_scope & F.expr(f"has_geospatial_issue = false AND {has_coordinates}")


def filter_eligible_messages(
    feed: DataFrame, class_key: int = BIRD_CLASS_KEY, status: str = "PRESENT"
) -> DataFrame:
    """Return the messages that satisfy :func:`is_eligible`, deduplicated by ``message_id``."""
    eligible = feed.filter(is_eligible(class_key, status))
    messages = eligible.selectExpr("message_id", *RECORD_COLUMNS)
    return top_n_per_key(messages, ["message_id"], ["occurrence_id"])


def measure_volume(records: DataFrame, threshold: int = MINIMUM_RECORDS) -> DataFrame:
    """Return a single row comparing the distinct id count with the threshold."""
    return records.agg(
        F.expr("count(DISTINCT occurrence_id) AS stored_records")
    ).selectExpr(
        "stored_records",
        f"{threshold}L AS threshold",
        "stored_records >= threshold AS passed",
        "if(passed, 'bronze', 'load') AS next_step",
    )


def check_min_volume(
    records: DataFrame, threshold: int = MINIMUM_RECORDS, strict: bool = False
) -> bool:
    """Return whether there are at least ``threshold`` distinct ids.

    With ``strict``, raise :class:`InsufficientRecordsError` instead of returning False. The exact
    count runs only if a cheap lower bound is inconclusive, in which case there are few ids.
    """
    if _distinct_ids_lower_bound(records, bits=4 * max(threshold, 1)) >= threshold:
        return True
    volume = measure_volume(records, threshold).first()
    if strict and not volume.passed:
        raise InsufficientRecordsError(
            f"{volume.stored_records} records are stored, {threshold} are needed"
        )
    return volume.passed


def _distinct_ids_lower_bound(records: DataFrame, bits: int) -> int:
    """Hash the ids into a bitmap and count the set bits. Only the bitmap is shuffled."""
    return (
        records.selectExpr(f"1 + pmod(xxhash64(occurrence_id), {bits}) AS bit")
        .groupBy(F.bitmap_bucket_number("bit"))
        .agg(
            F.expr(
                "bitmap_count(bitmap_construct_agg(bitmap_bit_position(bit))) AS set_bits"
            )
        )
        .agg(F.expr("coalesce(sum(set_bits), 0)"))
        .first()[0]
    )
