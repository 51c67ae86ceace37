"""Upsert the change feed into the stored records in weekly batches, avoiding a full reload."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.dates import week_start
from effortmap.incremental.versions import VersionedTable, messages_to_versions
from effortmap.operators.dedup import top_n_per_key
from effortmap.sources.editions import VersionedStore
from effortmap.sources.schemas import RECORD_SCHEMA, RECORD_COLUMNS
from effortmap.sources.scratch import WorkingCopy
from effortmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CURRENT_RECORDS = "current.records"

_CHECKSUM_SQL = """count(*) || ' ' || sum(
    CAST(xxhash64(message_id, occurrence_id, last_interpreted) AS DECIMAL(28, 0)))"""


class CurrentRecords:
    """Maintain the catalog table ``current.records``: each record's latest version, unfiltered."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = VersionedTable(warehouse, "current.record_versions", RECORD_SCHEMA)
        self._progress = VersionedStore(
            warehouse.spark, warehouse.home("current.merged_weeks")
        )

    def seed(self, occurrences: DataFrame) -> None:
        """Seed the table with the latest row per id, using ``ingested_at`` as its version time."""
        latest = top_n_per_key(occurrences, ["occurrence_id"], ["ingested_at DESC"])
        self.table.seed(latest.selectExpr(*RECORD_COLUMNS, "ingested_at AS version_at"))
        self.table.publish(CURRENT_RECORDS)

    def read(self) -> DataFrame:
        """Return the records as of the last merged week."""
        return self.warehouse.read(CURRENT_RECORDS)

    def catch_up(self, feed: DataFrame) -> dict[str, int]:
        """Merge each pending ``received_at`` week and return the changed row count per week.

        Progress is saved after each week with a checksum of its messages. A week is merged again
        if its checksum changes. The target table is scanned only once for all pending weeks.
        """
        merged_checksums = self._progress.notes()
        received_week = week_start("received_at").cast("string")
        feed_checksums = sorted(
            feed.groupBy(received_week).agg(F.expr(_CHECKSUM_SQL)).collect()
        )
        pending = {
            week: checksum
            for week, checksum in feed_checksums
            if merged_checksums.get(week) != checksum
        }
        if not pending:
            return {}

        change_counts = {}
        first_batch_id = self.table.changes.next_batch()
        with WorkingCopy(
            self.table.versions_of(feed.filter(received_week.isin(*pending)))
        ) as baseline:
            for batch_id, (week, checksum) in enumerate(
                pending.items(), first_batch_id
            ):
                applied_changes = self.table.changes.read(
                    range(first_batch_id, batch_id)
                ).select(*baseline.columns)
                versions = messages_to_versions(_filter_by_received_week(feed, week))
                change_counts[week] = self.table.merge(
                    batch_id, versions, baseline.union(applied_changes)
                )
                self.table.publish(CURRENT_RECORDS)
                merged_checksums[week] = checksum
                self._progress.note(**merged_checksums)
                log.info("week of %s: %d records changed", week, change_counts[week])
        return change_counts


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert loaded records to feed messages with a null ``message_id`` so they can be merged."""
    timestamp_exprs = (
        f"ingested_at AS {name}" for name in ("last_interpreted", "received_at")
    )
    return records.selectExpr(
        "CAST(NULL AS BIGINT) AS message_id", *RECORD_COLUMNS, *timestamp_exprs
    )


def _filter_by_received_week(feed: DataFrame, week: str) -> DataFrame:
    next_week = date.fromisoformat(week) + timedelta(weeks=1)
    return feed.filter(
        f"received_at >= '{week}T00:00:00Z' AND received_at < '{next_week}T00:00:00Z'"
    )
