"""Build and publish the two weekly reports using only stored warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from effortmap.models.registry import read_model
from effortmap.operators.lineage import checkpoint
from effortmap.operators.parallel import run_in_parallel
from effortmap.reports import continents
from effortmap.sources.warehouse import Warehouse


def cell_ranking(warehouse: Warehouse) -> DataFrame:
    """Return each cell's z-score and rank from the bias metrics table, least sampled first."""
    return (
        read_model(warehouse, "bias_metrics")
        .selectExpr(
            "grid_cell",
            "grid_label",
            "continent",
            "total_observations",
            "try_divide(total_observations - global_avg, global_std) AS sampling_zscore",
            "undersampled_rank",
        )
        .orderBy("undersampled_rank", "grid_cell")
    )


def continent_totals(warehouse: Warehouse) -> DataFrame:
    """Count rows, species and cells per continent in the silver table, largest first."""
    return continents.summarize_continents(read_model(warehouse, "silver_build"))


REPORTS = {"zscore_report": cell_ranking, "continent_summary": continent_totals}


def deliver_reports(warehouse: Warehouse) -> None:
    """Replace the ``reports.<name>`` tables. Both are computed before either is written."""

    def compute_report(name: str) -> DataFrame:
        return checkpoint(REPORTS[name](warehouse))

    reports = run_in_parallel(
        warehouse.spark, *(partial(compute_report, name) for name in REPORTS)
    )
    for name, report in zip(REPORTS, reports):
        warehouse.replace(f"reports.{name}", report)


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the latest published version of a report."""
    return warehouse.read(f"reports.{name}")
