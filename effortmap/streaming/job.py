"""Base classes for streaming jobs: starting, stopping and resuming from a checkpoint."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from effortmap.operators.lineage import checkpoint
from effortmap.session import use_rocksdb_state_store
from effortmap.sources.batches import BatchLog, Snapshot
from effortmap.sources.warehouse import Warehouse
from effortmap.streaming.arrivals import (
    ARRIVAL_ORDER,
    first_per_unseen_key,
    detect_seen_keys,
)
from effortmap.streaming.landing import FEED, LandingSource


class StreamJob(ABC):
    """A streaming job that applies micro-batches to warehouse tables.

    On restart, Spark replays the uncommitted micro-batch with the same batch id. Every table is
    written per batch id and read as of that id, so each row takes effect exactly once.
    """

    name: str
    landing: LandingSource = FEED

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.root = warehouse.home(f"streams.{self.name}")

    def seed(self, occurrences: DataFrame) -> None:
        """Initialise the job once with records that predate the stream. No-op by default."""

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations that run before :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Batch ids start at 1; 0 is reserved for seed data.

        Streaming state is committed as ``batch_df`` is evaluated. A stateful job must therefore
        evaluate all of it exactly once, even on a replay where its tables are already written.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has published so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, triggering at interval ``every`` or else ``availableNow``."""
        use_rocksdb_state_store(self.spark)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, epoch_id: self.apply(batch_df, epoch_id + 1))
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def follow(
        self,
        landing_dir: str,
        every: str | None = None,
        predicate: Column | None = None,
    ) -> None:
        """Process new data in a landing directory and stop, or keep polling if ``every`` is set.

        If ``predicate`` is given, only matching rows are processed.
        """
        stream = self.landing.stream(self.spark, landing_dir)
        self.start(
            stream if predicate is None else stream.filter(predicate), every
        ).awaitTermination()

    def _log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, f"{self.root}/{name}", schema)

    def _snapshot(self, name: str, schema: str) -> Snapshot:
        return Snapshot(self.spark, f"{self.root}/{name}", schema)


class DeduplicatingStreamJob(StreamJob):
    """A job that processes only the first message per key and skips keys in ``known_keys``.

    Known keys are loaded into streaming state once, so a micro-batch's cost scales with its own
    size. A processed message is never retracted: if a key's messages differ, land them in order.
    """

    key_schema: str

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.keys = StructType.fromDDL(self.key_schema).names
        self.known_keys = self._log("known_keys", self.key_schema)

    @abstractmethod
    def select(self, stream: DataFrame) -> DataFrame:
        """Select the eligible messages, including their key and arrival order columns."""

    @abstractmethod
    def add(self, deduped_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch's deduplicated messages to the job's tables."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = self.select(stream)
        seen_keys = detect_seen_keys(
            messages.select(*self.keys), self.known_keys.stream()
        )
        return messages.unionByName(seen_keys, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.add(
            checkpoint(first_per_unseen_key(batch_df, self.keys, ARRIVAL_ORDER)),
            batch_id,
        )
