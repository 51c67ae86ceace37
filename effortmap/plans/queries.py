"""End-to-end jobs over a data directory, each using a new warehouse in the shared directory."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortmap.ingest.store import RawStore
from effortmap.models import as_coded
from effortmap.models.registry import MODELS, build_model, read_model
from effortmap.operators.lineage import checkpoint
from effortmap.operators.parallel import run_in_parallel
from effortmap.plans.backfill import YearlySilver
from effortmap.plans.delivery import read_report
from effortmap.plans.layers import (
    LAYER_OF,
    LAYERS,
    BuildStopped,
    ResumableBuild,
    build_layer,
)
from effortmap.plans.refresh import refresh
from effortmap.quality.suite import check_warehouse
from effortmap.session import accepted_years
from effortmap.sources.tables import read_table
from effortmap.sources.warehouse import Warehouse


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job from volume check to data quality checks and return the bias metrics."""
    warehouse = Warehouse.private(spark)
    RawStore(warehouse).seed(read_table(spark, data_dir, "occurrences"))
    result = refresh(
        warehouse, read_table(spark, data_dir, "harvest_pages"), deliver=False
    )
    return read_model(warehouse, "bias_metrics").select(
        "grid_cell",
        "country",
        "continent",
        "total_observations",
        "unique_species",
        "unique_observers",
        "undersampled_rank",
        "bias_category",
        F.lit(result.load is not None).alias("loaded"),
    )


def weekly_report_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job including report delivery, and return the union of both reports."""
    warehouse = Warehouse.private(spark)
    RawStore(warehouse).seed(read_table(spark, data_dir, "occurrences"))
    refresh(warehouse, read_table(spark, data_dir, "harvest_pages"))
    cells = read_report(warehouse, "zscore_report").selectExpr(
        "'cells' AS report",
        "grid_cell AS area",
        "continent",
        "grid_label",
        "total_observations AS observations",
        "bigint(NULL) AS unique_species",
        "bigint(NULL) AS grid_cells",
        "sampling_zscore",
        "undersampled_rank AS report_rank",
    )
    continents = read_report(warehouse, "continent_summary").selectExpr(
        "'continents' AS report",
        "continent AS area",
        "*",
        "bigint(rank() OVER (ORDER BY observations DESC)) AS report_rank",
    )
    return cells.unionByName(continents, allowMissingColumns=True)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort a build before the fact table, resume it, and report which run built each model."""
    raw = read_table(spark, data_dir, "occurrences")

    def stop_before_fact(model: str) -> None:
        if model == "fact_observations":
            raise BuildStopped(model)

    interrupted_warehouse = Warehouse.private(spark)
    with suppress(BuildStopped):
        ResumableBuild(interrupted_warehouse, "restart").run(raw, stop_before_fact)

    resumed_warehouse = Warehouse.private(spark, interrupted_warehouse.root)
    build = ResumableBuild(resumed_warehouse, "restart")
    build.run(raw)
    run_by_layer = build.finished_layers()
    model_summaries = [
        read_model(resumed_warehouse, model).selectExpr(
            f"'{model}' AS model",
            f"'{layer}' AS layer",
            f"{run_by_layer[layer]} AS built_in_run",
            "count(*) AS row_count",
        )
        for model, layer in LAYER_OF.items()
    ]
    return reduce(DataFrame.union, model_summaries)


def layer_rebuild(
    spark: SparkSession, data_dir: str, first_build_at: str = "2026-04-01T00:00:00Z"
) -> DataFrame:
    """Rebuild only the marts after loading more data into silver, and compare model row counts."""
    raw = read_table(spark, data_dir, "occurrences")
    warehouse = Warehouse.private(spark)
    initial_records = raw.filter(
        F.col("ingested_at") < F.to_timestamp(F.lit(first_build_at))
    )
    for layer in LAYERS:
        build_layer(warehouse, layer, initial_records)
    counts_before = checkpoint(_count_model_rows(warehouse, "rows_before"))
    for layer in ("bronze", "silver", "marts"):
        build_layer(warehouse, layer, raw)
    return counts_before.join(_count_model_rows(warehouse, "rows_after"), "model")


def year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latest year into a silver table, rewriting only the changed year partitions."""
    raw = read_table(spark, data_dir, "occurrences")
    table = YearlySilver(Warehouse.private(spark))

    def count_rows_by_year(alias: str) -> DataFrame:
        return table.read().groupBy("year").agg(F.expr(f"count(*) AS {alias}"))

    year_range = accepted_years(spark)
    table.build(raw, year_range._replace(last=year_range.last - 1))
    counts_before = checkpoint(count_rows_by_year("rows_before"))
    rewritten_years = table.widen(raw, year_range)
    yearly_counts = counts_before.join(
        count_rows_by_year("rows_after"), "year", "full"
    ).fillna(0)
    return yearly_counts.withColumn("rewritten", F.col("year").isin(rewritten_years))


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and run the 37 data quality checks; any violation fails the run."""
    warehouse = _build_staged_warehouse(spark, data_dir)
    build_layer(warehouse, "marts")
    build_model(warehouse, "bias_metrics")
    return check_warehouse(warehouse)


def check_suite_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 37 data quality checks on models with duplicate keys to show which checks fail."""
    warehouse = _build_staged_warehouse(spark, data_dir)
    staging = read_model(warehouse, "staging_view")
    run_in_parallel(
        spark,
        lambda: warehouse.replace(
            MODELS["bias_metrics"].table, as_coded.bias_metrics(staging)
        ),
        lambda: warehouse.replace(
            MODELS["dim_species"].table, as_coded.dim_species(staging)
        ),
        lambda: warehouse.replace(
            MODELS["dim_geography"].table, as_coded.dim_geography(staging)
        ),
        lambda: build_model(warehouse, "dim_date"),
        lambda: build_model(warehouse, "fact_observations"),
    )
    return check_warehouse(warehouse, enforce=False)


def _build_staged_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.private(spark)
    build_model(warehouse, "silver_build", read_table(spark, data_dir, "occurrences"))
    build_layer(warehouse, "staging")
    return warehouse


def _count_model_rows(warehouse: Warehouse, alias: str) -> DataFrame:
    counts = [
        read_model(warehouse, model).selectExpr(
            f"'{model}' AS model", f"count(*) AS {alias}"
        )
        for model in MODELS
    ]
    return reduce(DataFrame.union, counts)
