"""SparkSession setup for the CLI and configuration shared by all jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

YEARS_KEY = "spark.effortmap.years"
BROADCAST_BYTES_KEY = "spark.effortmap.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.effortmap.rowsPerTask"
BYTES_PER_TASK_KEY = "spark.effortmap.bytesPerTask"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches reuse more generated classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # On restart, a changelog is replayed key by key, whereas snapshot files are just copied back.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class YearRange(NamedTuple):
    """An inclusive range of observation years."""

    first: int
    last: int


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("effortmap")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def accepted_years(spark: SparkSession) -> YearRange:
    """Return the valid year range for records, configured in the form ``1900-2026``."""
    first, last = spark.conf.get(YEARS_KEY, "1900-2026").split("-")
    return YearRange(int(first), int(last))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 << 20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a skewed key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "1000000"))


def bytes_per_task(spark: SparkSession) -> int:
    """Return the target number of Parquet bytes per sort task.

    The data expands more than tenfold in memory, so larger inputs would spill.
    """
    return int(spark.conf.get(BYTES_PER_TASK_KEY, str(32 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also determines table bucket counts."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def scale_shuffle_partitions(df: DataFrame) -> None:
    """Increase the session's shuffle partition count to bound the input bytes per task.

    The count grows in powers of two and never decreases, so similarly sized tables get matching
    bucket counts.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    input_bytes = sum(
        s.relation().sizeInBytes() for s in scans if s.nodeName() == "LogicalRelation"
    )
    required_partitions = math.ceil(input_bytes / bytes_per_task(spark))
    if required_partitions > shuffle_partitions(spark):
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        target_partitions = min(
            1 << (required_partitions - 1).bit_length(), max_buckets
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY, max(target_partitions, shuffle_partitions(spark))
        )


def limit_input_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily size input partitions to sort in memory, unless a size is already configured."""
    max_bytes = spark.conf.get(_MAX_PARTITION_BYTES_KEY, None) or str(
        bytes_per_task(spark)
    )
    return _override_conf(spark, _MAX_PARTITION_BYTES_KEY, max_bytes)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when each query ends rather than on garbage collection.

    Intended for writes. A query whose results are fetched lazily still needs its shuffle files.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB unless a state store is configured, since the seen IDs would outgrow the heap."""
    for key, value in _ROCKSDB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
