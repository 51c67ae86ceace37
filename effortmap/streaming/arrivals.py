"""Deduplicate a stream by key, tracking seen keys in Spark's state store.

``dropDuplicates`` would keep an arbitrary row and send all rows of a key to one task. Aggregating
the keys instead lets Spark partially aggregate hot keys before the shuffle, and the first row is
then chosen by sort order. State holds only keys, and no watermark evicts them or drops late rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.operators.dedup import top_n_per_key

ARRIVAL_ORDER = ("received_at", "message_id")


def detect_seen_keys(incoming_keys: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the ``incoming_keys`` already seen in an earlier micro-batch or in ``known_keys``.

    Both inputs are streams of keys; the result requires the ``update`` output mode. A micro-batch
    looks up only its own keys. In a stream, ``current_timestamp`` is the micro-batch timestamp,
    which stays the same on replay.
    """
    timestamped_keys = incoming_keys.withColumn(
        "met_at", F.current_timestamp()
    ).unionByName(known_keys.withColumn("met_at", F.timestamp_seconds(F.lit(0))))
    return (
        timestamped_keys.groupBy(*incoming_keys.columns)
        .agg(F.expr("min(met_at) < max(met_at) AS is_returning"))
        .filter("is_returning")
    )


def first_per_unseen_key(
    batch_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per unseen key of a micro-batch unioned with :func:`detect_seen_keys`."""
    first_rows = top_n_per_key(batch_df, keys, ["is_returning NULLS LAST", *order_by])
    return first_rows.filter("is_returning IS NULL").drop("is_returning")
