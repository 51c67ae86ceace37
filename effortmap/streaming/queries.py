"""Replay a data directory through the streaming jobs, restarting them after every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effortmap.sources.tables import read_table
from effortmap.sources.warehouse import Warehouse
from effortmap.streaming.activity import Sessioniser, WindowCounter
from effortmap.streaming.job import StreamJob
from effortmap.streaming.loading import PageLoader, SilverUpserter
from effortmap.streaming.monitoring import (
    BiasReporter,
    FirstSightingAnnouncer,
    ThresholdAlerter,
)
from effortmap.streaming.replay import replay


def stream_load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pages into the raw store as they land, inserting each occurrence exactly once."""
    return _run_replay(PageLoader, spark, data_dir)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a silver table, deleting records that become invalid."""
    return _run_replay(SilverUpserter, spark, data_dir)


def stream_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-cell bias report from the feed."""
    return _run_replay(BiasReporter, spark, data_dir)


def stream_window_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute continent shares over sliding one-week windows, tracking late messages separately."""
    return _run_replay(WindowCounter, spark, data_dir)


def stream_first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for the first sighting of each species in each cell."""
    return _run_replay(FirstSightingAnnouncer, spark, data_dir)


def stream_cell_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cell's messages to distinguish steady coverage from one-off campaigns."""
    return _run_replay(Sessioniser, spark, data_dir)


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a new record moves a cell into the next bias category."""
    return _run_replay(ThresholdAlerter, spark, data_dir)


def _run_replay(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(Warehouse.private(spark))
    job.seed(read_table(spark, data_dir, "occurrences"))
    return replay(job, read_table(spark, data_dir, job.landing.table))
