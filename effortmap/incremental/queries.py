"""Incremental jobs over a data directory. Each creates a new warehouse in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effortmap.incremental.cells import CellMetrics
from effortmap.incremental.history import RecordHistory
from effortmap.incremental.records import CurrentRecords
from effortmap.incremental.refresh import refresh_incrementally
from effortmap.ingest.admission import is_eligible
from effortmap.ingest.store import RawStore
from effortmap.models.metrics import REGION_COLUMNS
from effortmap.models.registry import read_model
from effortmap.operators.lineage import checkpoint
from effortmap.plans.layers import ResumableBuild
from effortmap.sources.tables import read_table
from effortmap.sources.warehouse import Warehouse


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored records by week, and return each id's latest version."""
    records = CurrentRecords(Warehouse.private(spark))
    records.seed(read_table(spark, data_dir, "occurrences"))
    records.catch_up(read_table(spark, data_dir, "occurrence_feed"))
    return records.read()


def incremental_cell_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored cell metrics from the feed, and compare every cell before and after."""
    cells = CellMetrics(Warehouse.private(spark))
    cells.seed(read_table(spark, data_dir, "occurrences"))
    before = cells.metrics.read().selectExpr(
        "grid_cell", "total_observations AS observations_before"
    )
    cells.apply(read_table(spark, data_dir, "occurrence_feed"))
    after = cells.metrics.read().withColumnRenamed(
        "total_observations", "observations_after"
    )
    return before.join(after, "grid_cell", "full").fillna(0)


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse from eligible feed records; compare monthly counts before and after."""
    warehouse = Warehouse.private(spark)
    store = RawStore(warehouse)
    store.seed(read_table(spark, data_dir, "occurrences"))
    ResumableBuild(warehouse, "start").run(store.read())
    join_keys = ["year", "month", *REGION_COLUMNS]
    monthly = read_model(warehouse, "monthly_distribution")
    before = checkpoint(
        monthly.selectExpr(*join_keys, "observations AS observations_before")
    )

    reopened = Warehouse.private(spark, warehouse.root)
    refresh_incrementally(
        reopened, read_table(spark, data_dir, "occurrence_feed"), is_eligible()
    )
    after = read_model(reopened, "monthly_distribution").drop("month_name", "season")
    return before.join(after, join_keys, "full").fillna(0)


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history: every version of each record with its validity interval."""
    history = RecordHistory(Warehouse.private(spark))
    history.seed(read_table(spark, data_dir, "occurrences"))
    history.update(read_table(spark, data_dir, "occurrence_feed"))
    return history.read()
