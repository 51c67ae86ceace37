"""Split harvests by modification time to work around the search service's offset limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.ingest.store import OFFSET_LIMIT
from effortmap.operators.intervals import with_running_total

# Target this fraction of the limit, so that a batch spanning a period boundary nearly always fits.
_TARGET_FILL_RATIO = 0.95


def plan_periods(inventory: DataFrame, limit: int = OFFSET_LIMIT) -> DataFrame:
    """Partition the source by last-modified time into periods of at most ``limit`` records.

    ``inventory`` lists the source's batches. A period runs from ``modified_from`` (inclusive) to
    ``modified_before`` (exclusive). The first and last are unbounded, so one search per period
    fetches every record exactly once. A single timestamp cannot be split: one that exceeds the
    limit gets its own period, and ``out_of_reach`` counts the excess. Batches with a null or
    negative count are reported in ``uncounted`` and make ``records`` a lower bound.
    """
    target_size = max(int(limit * _TARGET_FILL_RATIO), 1)
    counts_by_timestamp = (
        inventory.select("batch_id", "last_interpreted", "record_count")
        .distinct()
        .groupBy(F.expr("unix_micros(last_interpreted) AS position"))
        .agg(
            F.expr("sum(greatest(record_count, 0)) AS amount"),
            F.expr("count(*) AS batches"),
            F.expr("count_if((record_count >= 0) IS NOT TRUE) AS uncounted"),
        )
    )
    # Within each bucket of the running total, only the last timestamp can exceed the limit.
    overflows = f"before % {target_size} + amount > {limit}"
    return (
        with_running_total(counts_by_timestamp)
        .withColumn("is_first", F.isnull("before"))
        .fillna({"before": 0})
        .groupBy(
            F.expr(f"before div {target_size} AS step"),
            F.expr(f"{overflows} AS overflows"),
        )
        .agg(
            F.expr(
                "timestamp_micros(if(any(is_first), NULL, min(position))) AS modified_from"
            ),
            F.expr("timestamp_micros(max_by(following, position)) AS modified_before"),
            F.expr("sum(batches) AS batches"),
            F.expr("sum(uncounted) AS uncounted"),
            F.expr("sum(amount) AS records"),
            F.expr(f"greatest(sum(amount) - {limit}, 0) AS out_of_reach"),
        )
        .drop("step", "overflows")
    )
