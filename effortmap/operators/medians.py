"""Exact medians per key, including keys with more values than a single task can sort."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import materialize_with_metrics
from effortmap.session import rows_per_task

_BUCKETS = 1024


def compute_exact_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the count (``size``) and exact ``median`` of each non-null key's finite values.

    Each iteration builds an equal-width histogram per key and keeps only the bucket containing the
    median. Once few enough values remain, each gets its own bucket and the search ends. Only
    bucket counts are shuffled. ``df`` is read once per iteration, so pass a materialized table.
    """
    search_ranges = df.groupBy(key).agg(
        F.expr("count(*) AS size"),
        F.expr("0L AS skipped"),
        F.expr("count(*) AS held"),
        F.expr(f"min({value_col}) AS low"),
        F.expr(f"max({value_col}) AS high"),
    )
    results = []
    while True:
        narrowed, metrics = materialize_with_metrics(
            _narrow_search_ranges(df, search_ranges, key, value_col),
            searches="count_if(NOT settled)",
        )
        results.append(narrowed.filter("settled").select(key, "size", "median"))
        if not metrics["searches"]:
            return reduce(DataFrame.unionByName, results)
        search_ranges = narrowed.filter("NOT settled").drop("settled", "median")


def _narrow_search_ranges(
    df: DataFrame, search_ranges: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Narrow each key's search range to the one or two buckets containing the middle ranks."""
    num_buckets = min(_BUCKETS, rows_per_task(df.sparkSession))
    bucket_expr = F.expr(f"""if(held <= {num_buckets} OR low = high, {value_col},
               floor(({value_col} - low) / (high - low) * {num_buckets})) AS bucket""")
    histogram = (
        join_lookup(df.select(key, value_col), search_ranges, [key])
        .filter(f"{value_col} BETWEEN low AND high")
        .groupBy(key, "size", "skipped", bucket_expr)
        .agg(
            F.expr("count(*) AS held"),
            F.expr(f"min({value_col}) AS first"),
            F.expr(f"max({value_col}) AS last"),
        )
    )
    median_buckets = (
        histogram.withColumn(
            "up_to", F.sum("held").over(Window.partitionBy(key).orderBy("bucket"))
        )
        .withColumn("skipped", F.expr("skipped + up_to - held"))
        .filter("skipped <= size div 2 AND skipped + held >= (size + 1) div 2")
    )
    # If two buckets remain, the middle values are the max of the first and the min of the second.
    return median_buckets.groupBy(key, "size").agg(
        F.expr("min(skipped) AS skipped"),
        F.expr("sum(held) AS held"),
        F.expr("min(first) AS low"),
        F.expr("max(last) AS high"),
        F.expr("count(*) = 2 OR min(first) = max(last) AS settled"),
        F.expr("(min(last) + max(first)) / 2 AS median"),
    )
