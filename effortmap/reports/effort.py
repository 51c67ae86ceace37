"""Sampling effort reports: observer concentration, time gaps and country coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortmap.functions.text import ANONYMOUS, country_code
from effortmap.operators.lineage import materialize_with_metrics
from effortmap.reports.cells import count_observations_and_species


def compute_observer_shares(clean_df: DataFrame) -> DataFrame:
    """Compute observer concentration per cell.

    Reports the anonymous share of all records, the top observer's share of named records, and the
    minimum number of observers that account for half of the named records.

    Observers with equal counts are aggregated into one row before the running total, so the window
    stays small even when a cell has millions of observers.
    """
    cell_window = Window.partitionBy("grid_cell")
    histogram = (
        clean_df.groupBy(
            "grid_cell", F.expr(f"nullif(observer_key, '{ANONYMOUS}') AS observer")
        )
        .agg(F.expr("count(*) AS n"))
        .groupBy("grid_cell", "n")
        .agg(
            F.expr("count(*) * n AS rows"),
            F.expr("count(observer) AS named"),
            F.expr("min(observer) AS first_name"),
        )
        .withColumns(
            {
                "named_rows": F.expr("sum(named * n)").over(cell_window),
                "so_far": F.expr("sum(named * n)").over(
                    cell_window.orderBy(F.desc("n"))
                ),
            }
        )
    )
    # Rows still needed to reach half after more active observers, doubled to keep integer math.
    shortfall_sql = "greatest(named_rows - 2 * (so_far - named * n), 0)"
    observers_needed_sql = f"least(named, ({shortfall_sql} + 2 * n - 1) div (2 * n))"
    return histogram.groupBy("grid_cell").agg(
        F.expr("sum(rows) AS observations"),
        F.expr("sum(rows - named * n) / sum(rows) AS anonymous_share"),
        F.expr("sum(named) AS named_observers"),
        F.expr("max_by(first_name, n) FILTER (WHERE named > 0) AS top_observer"),
        F.expr("max(try_divide(n, named_rows)) FILTER (WHERE named > 0) AS top_share"),
        F.expr(
            f"sum({observers_needed_sql}) FILTER (WHERE named > 0) AS observers_for_half"
        ),
    )


def compute_time_gaps(clean_df: DataFrame) -> DataFrame:
    """Compute each cell's longest run of consecutive sampled months, longest gap and staleness."""
    cell_window = Window.partitionBy("grid_cell").orderBy("number")
    sampled_months = (
        clean_df.selectExpr("grid_cell", "year * 12 + month AS number")
        .distinct()
        .withColumn("previous", F.lag("number").over(cell_window))
        .withColumn(
            "run_start",
            F.expr("max(if(number = previous + 1, 0, number))").over(cell_window),
        )
    )
    cells, metrics = materialize_with_metrics(
        sampled_months.groupBy("grid_cell").agg(
            F.expr("int(count(*)) AS sampled_months"),
            F.expr("max(number) - min(number) + 1 AS span_months"),
            F.expr("max(number - run_start) + 1 AS longest_run"),
            F.expr("coalesce(max(number - previous) - 1, 0) AS longest_gap"),
            F.expr("max(number) AS last_month"),
        ),
        latest="coalesce(max(last_month), 0)",
    )
    return cells.selectExpr(
        "* EXCEPT (last_month)", f"{metrics['latest']} - last_month AS months_stale"
    )


def compute_country_coverage(clean_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each listed country's observations per area and per capita, ranked by the former."""
    counts = count_observations_and_species(
        clean_df.withColumn("country_code", country_code()), "country_code"
    )

    def rate_sql(scale: int, divisor: str) -> str:
        valid_divisor_sql = f"{divisor} > 0 AND {divisor} < double('inf')"
        return f"if({valid_divisor_sql}, {scale}D * observations / {divisor}, NULL)"

    coverage = countries.join(counts, "country_code", "left").selectExpr(
        "country_code",
        "country_name",
        "coalesce(total_observations, 0) AS observations",
        "coalesce(unique_species, 0) AS unique_species",
        f"{rate_sql(1000, 'area_km2')} AS obs_per_1000_km2",
        f"{rate_sql(1_000_000, 'population')} AS obs_per_million_people",
    )
    rank_sql = "bigint(rank() OVER (ORDER BY obs_per_1000_km2 NULLS LAST))"
    return coverage.selectExpr(
        "*", f"if(obs_per_1000_km2 IS NULL, NULL, {rank_sql}) AS undersampled_rank"
    )
