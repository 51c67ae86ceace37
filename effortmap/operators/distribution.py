"""Exact ranks, quartiles and z-scores of counts, without sorting the input rows.

All statistics are computed on a histogram of the counts, which stays small regardless of the
number of cells: counts that sum to N have fewer than sqrt(2N) distinct positive values, or under
1.5 million for a trillion records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortmap.functions.categories import bias_category
from effortmap.operators.joins import join_lookup


def compute_count_distribution(
    df: DataFrame, count_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return distribution statistics for each group and distinct value of ``count_col``.

    ``tied``, ``below`` and ``above`` count the rows with an equal, smaller and greater value.
    ``size``, ``total``, ``mean``, ``std`` (sample), ``p25``, ``p50`` and ``p75`` (interpolated)
    describe the group. ``undersampled_rank``, ``oversampled_rank``, ``sampling_zscore`` and
    ``bias_category`` are derived from them.
    """
    running_window = Window.partitionBy(*group_cols).orderBy(count_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = df.groupBy(*group_cols, count_col).agg(F.expr("count(*) AS tied"))
    stats = histogram.withColumns(
        {
            "up_to": F.sum("tied").over(running_window),
            "size": F.sum("tied").over(full_window),
            "total": F.expr(f"sum(tied * {count_col})").over(full_window),
            "quartiles": F.expr(
                f"percentile({count_col}, array(0.25, 0.5, 0.75), tied)"
            ).over(full_window),
        }
    ).withColumn(
        "squares",
        F.expr(f"sum(tied * pow({count_col} - total / size, 2))").over(full_window),
    )
    return stats.selectExpr(
        *group_cols,
        count_col,
        "tied",
        "up_to - tied AS below",
        "size - up_to AS above",
        "size",
        "total",
        "total / size AS mean",
        "sqrt(try_divide(squares, size - 1)) AS std",
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
        "below + 1 AS undersampled_rank",
        "above + 1 AS oversampled_rank",
        f"try_divide({count_col} - mean, std) AS sampling_zscore",
    ).withColumn("bias_category", bias_category(count_col))


def with_distribution_stats(
    df: DataFrame,
    count_col: str,
    stat_exprs: Sequence[str],
    group_cols: Sequence[str] = (),
    population: DataFrame | None = None,
) -> DataFrame:
    """Add columns from ``stat_exprs``, SQL expressions over :func:`compute_count_distribution`.

    ``df`` is read twice, so pass a checkpoint or a table, or pass a materialized DataFrame with
    the same rows as ``population``. Group columns must not be null. A single histogram has bounded
    size and is always broadcast. The number of groups is unbounded, so the size of grouped
    histograms is checked first.
    """
    keys = [*group_cols, count_col]
    source = df if population is None else population
    stats = compute_count_distribution(source, count_col, group_cols).selectExpr(
        *keys, *stat_exprs
    )
    joined = (
        join_lookup(df, stats, keys)
        if group_cols
        else df.join(F.broadcast(stats), keys)
    )
    return joined.selectExpr(*df.columns, *stats.columns[len(keys) :])


def filter_at_most_median(df: DataFrame, count_col: str) -> DataFrame:
    """Return the rows whose count does not exceed the interpolated median. Reads ``df`` twice."""
    return (
        with_distribution_stats(df, count_col, ["p50"])
        .filter(f"{count_col} <= p50")
        .drop("p50")
    )
