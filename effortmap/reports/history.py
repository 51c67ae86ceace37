"""Point-in-time snapshots of the bias report after each weekly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortmap.functions.dates import week_start
from effortmap.models.cleaning import (
    NEWEST_FIRST,
    VERSION_COLUMNS,
    VERSION_SQL,
    filter_valid_records,
)
from effortmap.operators.dedup import top_n_per_key
from effortmap.operators.distribution import with_distribution_stats
from effortmap.operators.lineage import checkpoint


def build_weekly_history(records: DataFrame) -> DataFrame:
    """Return the count, rank, category and previous report's category per load week and cell.

    To avoid cleaning the raw data once per week, each ID's versions are converted into per-cell
    deltas. A cell's count in any week is the running sum of its deltas.
    """
    records_with_week = records.withColumn("week_start", week_start("ingested_at"))
    calendar = checkpoint(
        records_with_week.select("week_start")
        .distinct()
        .selectExpr(
            "week_start",
            "row_number() OVER (ORDER BY week_start) AS report",
            "count(*) OVER () AS reports",
        )
    )
    cell_window = Window.partitionBy("grid_cell").orderBy("report")
    counts = (
        _compute_weekly_deltas(records_with_week)
        .join(F.broadcast(calendar), "week_start")
        .withColumns(
            {
                "total_observations": F.sum("change").over(cell_window),
                "next_change": F.lead("report").over(cell_window),
            }
        )
        .filter("total_observations > 0")
        .selectExpr(
            "explode(sequence(report, coalesce(next_change - 1, reports))) AS report",
            "grid_cell",
            "total_observations",
        )
    )
    stat_columns = ["undersampled_rank", "bias_category"]
    ranked = with_distribution_stats(
        checkpoint(counts), "total_observations", stat_columns, ["report"]
    )
    return (
        ranked.withColumn(
            "before", F.lag(F.struct("report", "bias_category")).over(cell_window)
        )
        .join(F.broadcast(calendar), "report")
        .selectExpr(
            "week_start",
            "grid_cell",
            "total_observations",
            *stat_columns,
            "if(before.report = report - 1, before.bias_category, NULL) AS previous_category",
        )
    )


def _compute_weekly_deltas(records_with_week: DataFrame) -> DataFrame:
    """Compute the net change in the number of clean rows per cell and week."""
    versions = filter_valid_records(records_with_week).select(
        "occurrence_id", "week_start", "grid_cell", *VERSION_COLUMNS
    )
    latest_per_week = top_n_per_key(
        versions, ["occurrence_id", "week_start"], NEWEST_FIRST
    )
    id_window = Window.partitionBy("occurrence_id").orderBy("week_start")
    return (
        latest_per_week.withColumn(
            "now", F.expr(f"max_by(grid_cell, {VERSION_SQL})").over(id_window)
        )
        .withColumn("before", F.lag("now").over(id_window))
        .selectExpr("week_start", "stack(2, now, 1, before, -1) AS (grid_cell, change)")
        .filter("grid_cell IS NOT NULL")
        .groupBy("grid_cell", "week_start")
        .agg(F.expr("sum(change) AS change"))
    )
