"""Run loads and load audits on a data directory. Each load uses a new warehouse."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from effortmap.ingest import admission, harvests, periods
from effortmap.ingest.store import RawStore
from effortmap.operators.parallel import run_in_parallel
from effortmap.sources.pages import land_pages, read_landed_pages
from effortmap.sources.schemas import RECORD_COLUMNS
from effortmap.sources.scratch import ScratchFolder
from effortmap.sources.tables import read_table
from effortmap.sources.warehouse import Warehouse


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed JSON pages into the raw store and return the inserted records."""
    store = RawStore(Warehouse.private(spark))
    with _seed_store_and_stage_pages(store, data_dir) as pages:
        store.load(pages)
    return store.read_loaded().selectExpr(*RECORD_COLUMNS)


def load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a load at offset 100 and resume it from 60, showing which run inserted each record."""
    warehouse = Warehouse.private(spark)
    initial_store = RawStore(warehouse)
    resumed_store = RawStore(Warehouse.private(spark, warehouse.root))
    with _seed_store_and_stage_pages(initial_store, data_dir) as pages:
        initial_store.load_range(pages, total=100)
        resumed_store.load_range(pages, resume_from=60)
    return resumed_store.read_loaded().selectExpr(
        "occurrence_id", "int(batch) AS run", "page_id", "species"
    )


def load_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per harvest the records that a load would insert, skip as duplicates, and fail on."""
    return harvests.count_load_outcomes(
        read_table(spark, data_dir, "harvest_pages"),
        read_table(spark, data_dir, "occurrences"),
    )


def harvest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges that each harvest needs to refetch."""
    return harvests.find_gaps(read_table(spark, data_dir, "harvest_pages"))


def harvest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a full harvest into modification-time periods that each fit within the offset limit."""
    return periods.plan_periods(read_table(spark, data_dir, "source_batches"))


def page_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile incoming fields and JSON types to show which are dropped or need coercion."""
    return harvests.profile_fields(read_table(spark, data_dir, "harvest_pages"))


def eligible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feed messages for birds recorded as present with usable coordinates."""
    return admission.filter_eligible_messages(
        read_table(spark, data_dir, "occurrence_feed")
    )


def volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the raw store has enough records for a rebuild or needs a load first."""
    return admission.measure_volume(read_table(spark, data_dir, "occurrences"))


@contextmanager
def _seed_store_and_stage_pages(store: RawStore, data_dir: str) -> Iterator[DataFrame]:
    """Seed the store from ``data_dir``, and yield its pages staged in a scratch landing folder."""
    spark = store.spark
    with ScratchFolder(spark, "landing") as landing_dir:
        run_in_parallel(
            spark,
            lambda: store.seed(read_table(spark, data_dir, "occurrences")),
            lambda: land_pages(
                read_table(spark, data_dir, "harvest_pages"), landing_dir
            ),
        )
        yield read_landed_pages(spark, landing_dir)
