"""SCD Type 2 record history with validity intervals for point-in-time queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortmap.functions.dates import HOUR_MICROS
from effortmap.incremental.records import records_to_messages
from effortmap.operators.dedup import top_n_per_key
from effortmap.operators.joins import BloomFilterSplitter, join_lookup
from effortmap.operators.lineage import materialize_with_metrics
from effortmap.session import rows_per_task
from effortmap.sources.batches import BatchLog
from effortmap.sources.schemas import RECORD_SCHEMA, RECORD_COLUMNS
from effortmap.sources.warehouse import Warehouse

HISTORY = "history.records"

_ID = "occurrence_id"
_RECORD = f"struct({', '.join(RECORD_COLUMNS)})"


class RecordHistory:
    """Maintain ``history.records``, which has one row per record change, numbered by ``version``.

    Every incoming version is also logged, including no-op updates. A no-op becomes a real change
    if a late-arriving version falls between it and its identical predecessor.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.versions = BatchLog(
            warehouse.spark,
            warehouse.home("history.versions"),
            f"{RECORD_SCHEMA}, valid_from timestamp, message_id bigint",
        )

    def seed(self, occurrences: DataFrame) -> None:
        """Seed the history from stored rows, valid from their ingestion times. Only seeds once."""
        self._append(0, records_to_messages(occurrences))

    def update(self, feed: DataFrame) -> None:
        """Merge messages in event-time order, recomputing history only for the affected ids."""
        self._append(self.versions.next_batch(), feed)

    def read(self) -> DataFrame:
        """Return all versions, valid over ``[valid_from, valid_to)``. A null end means current."""
        return self.warehouse.read(HISTORY)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each record that was valid at ``timestamp``."""
        is_expired = F.coalesce(F.col("valid_to") <= timestamp, F.lit(False))
        return self.read().filter((F.col("valid_from") <= timestamp) & ~is_expired)

    def _append(self, batch_id: int, messages: DataFrame) -> None:
        """Log a batch, then apply it along with any batches pending from an interrupted run."""
        new_versions = messages.selectExpr(
            *RECORD_COLUMNS, "last_interpreted AS valid_from", "message_id"
        )
        self.versions.write(batch_id, new_versions)
        batch_ids = self.versions.batches()
        if not self.warehouse.has(HISTORY):
            self.warehouse.replace(
                HISTORY, changes(self.versions.read()), edition=batch_ids[-1]
            )
            return
        last_applied_batch = self.warehouse.edition(HISTORY).number
        if pending_batches := [
            batch for batch in batch_ids if batch > last_applied_batch
        ]:
            splitter = BloomFilterSplitter(self.versions.read(pending_batches), [_ID])
            affected_versions, _ = splitter.of(self.versions.read().dropna(subset=_ID))
            _, unaffected_history = splitter.of(self.read().dropna(subset=_ID))
            unchanged = unaffected_history.unionByName(
                self.read().filter(f"{_ID} IS NULL")
            )
            recomputed = changes(affected_versions)
            self.warehouse.replace(
                HISTORY, unchanged.unionByName(recomputed), edition=pending_batches[-1]
            )


def changes(versions: DataFrame) -> DataFrame:
    """Drop consecutive duplicate versions, then assign version numbers and validity intervals.

    Versions are counted per id first so that single-version records skip the shuffle and sort.
    ``versions`` is scanned more than once and should be materialized.
    """
    is_hot_key = f"count > {rows_per_task(versions.sparkSession)}"
    multi_version_ids, metrics = materialize_with_metrics(
        versions.groupBy(_ID).count().filter("count > 1"),
        busy=f"count_if({is_hot_key})",
    )
    multi_version, single_version = BloomFilterSplitter(multi_version_ids, [_ID]).of(
        versions
    )
    if metrics["busy"]:
        multi_version = _deduplicate_by_timestamp(multi_version)
    return _build_change_history(
        multi_version, multi_version_ids.filter(is_hot_key)
    ).unionByName(
        single_version.selectExpr(*RECORD_COLUMNS, "1 AS version", "valid_from"),
        allowMissingColumns=True,
    )


def _build_change_history(versions: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Build the change history by comparing each version with its predecessor.

    Ids in ``hot_keys`` have more versions than one task should sort. To limit skew, they are split
    into hourly blocks that are processed independently and merged using one summary row per block.
    """
    with_blocks = join_lookup(versions, hot_keys, [_ID], "left").withColumn(
        "block",
        F.expr(f"if(count IS NULL, NULL, unix_micros(valid_from) div {HOUR_MICROS})"),
    )
    tie_breaker = F.desc_nulls_first("message_id")
    block_window = Window.partitionBy(_ID, "block").orderBy("valid_from", tie_breaker)
    block_changes = (
        with_blocks.withColumn(
            "is_tied", F.lag("valid_from").over(block_window) == F.col("valid_from")
        )
        .filter("is_tied IS NOT TRUE")
        .withColumn("before", F.lag(F.expr(_RECORD)).over(block_window))
        .filter(f"NOT {_RECORD} <=> before")
        .withColumn("place", F.row_number().over(block_window))
        .withColumn("valid_to", F.lead("valid_from").over(block_window))
    )
    block_boundaries = _compute_block_boundaries(
        block_changes.filter("block IS NOT NULL")
    )
    return (
        join_lookup(block_changes, block_boundaries, [_ID, "block"], "left")
        .filter("place > 1 OR continues IS NOT TRUE")
        .selectExpr(
            *RECORD_COLUMNS,
            "int(place + coalesce(shift, 0)) AS version",
            "valid_from",
            "coalesce(valid_to, next_change) AS valid_to",
        )
    )


def _deduplicate_by_timestamp(versions: DataFrame) -> DataFrame:
    """Keep one row per id and timestamp, preferring the stored row, then the highest message id."""
    return top_n_per_key(versions, [_ID, "valid_from"], ["message_id DESC NULLS FIRST"])


def _compute_block_boundaries(block_changes: DataFrame) -> DataFrame:
    """Return one summary row per id and block, used to merge adjacent blocks.

    ``continues`` is true if the block's first record equals the previous block's last, ``shift``
    is the version number offset, and ``next_change`` is the first change time in any later block.
    """
    asc_window = Window.partitionBy(_ID).orderBy("block")
    desc_window = Window.partitionBy(_ID).orderBy(F.desc("block"))
    later_blocks = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        block_changes.groupBy(_ID, "block")
        .agg(
            F.expr(f"min_by({_RECORD}, place) AS opening"),
            F.expr(f"max_by({_RECORD}, place) AS closing"),
            F.expr("count(*) AS size"),
            F.expr("min(valid_from) AS first_time"),
            F.expr("min(valid_to) AS second_time"),
        )
        .withColumn(
            "continues", F.lag("closing").over(asc_window).eqNullSafe(F.col("opening"))
        )
        .select(
            _ID,
            "block",
            "continues",
            (
                F.expr("sum(size - int(continues))").over(asc_window) - F.col("size")
            ).alias("shift"),
            F.expr("min(if(continues, second_time, first_time))")
            .over(later_blocks)
            .alias("next_change"),
        )
    )
