"""Crash-safe Parquet tables with idempotent batch writes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from effortmap.sources import files
from effortmap.sources.editions import CommittedVersion, VersionedStore
from effortmap.sources.tables import empty_table


class BatchLog:
    """An append-only table partitioned by batch ID.

    A batch is visible only after Spark commits the write, and rewriting a committed batch is a
    no-op. Replaying a batch after a crash therefore neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._next: int | None = None

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        dir_names = files.list_folders_containing(self.spark, self.path, "_SUCCESS")
        return sorted(int(name.removeprefix("batch=")) for name in dir_names)

    def next_batch(self) -> int:
        """Return the ID after the last committed batch. ID 0 is reserved for the initial load.

        Only the first call lists the table directory. Later calls resume from the cached ID.
        """
        self._next = self._next or max(self.batches(), default=0) + 1
        while self.has(self._next):
            self._next += 1
        return self._next

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return files.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def write(self, batch_id: int, df: DataFrame) -> int:
        """Append a batch unless it is already committed, and return the number of rows written."""
        if self.has(batch_id):
            return 0
        write_metrics = Observation()
        writer = df.observe(write_metrics, F.expr("count(*) AS rows")).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self._folder(batch_id), mode="overwrite", compression="zstd")
        return write_metrics.get["rows"]

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), with their IDs in column ``batch``."""
        schema = f"{self.schema}, batch bigint"
        paths = [
            self._folder(b)
            for b in (self.batches() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the table as it was before ``batch_id``, even if that batch is being replayed."""
        return self.read(
            committed_id for committed_id in self.batches() if committed_id < batch_id
        )

    def stream(self) -> DataFrame:
        """Read all existing and future batches as a stream."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{self.path}/batch=*")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class Snapshot:
    """A table that each batch fully replaces. The previous version stays readable during writes."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self._editions = VersionedStore(spark, path)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Publish a batch's snapshot, unless that batch or a later one is already committed."""
        self._editions.publish(
            lambda folder: df.write.parquet(folder, "overwrite"), batch_id
        )

    def last_batch(self) -> int | None:
        """Return the batch ID of the latest snapshot, or None if there is no snapshot."""
        latest = self._editions.latest()
        return latest.number if latest else None

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._rows(self._editions.latest())

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the snapshot preceding ``batch_id``, even if that batch is being replayed."""
        return self._rows(self._editions.latest(before=batch_id))

    def _rows(self, version: CommittedVersion | None) -> DataFrame:
        if version is None:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(version.folder)
