"""Per-key deduplication, top-N and mode operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.operators.joins import prefilter_by_keys


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by the SQL sort expressions in ``order_by``."""
    return rank_top_n_per_key(df, keys, order_by, n, "_place").drop("_place")


def rank_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the same rows as :func:`top_n_per_key`, with a 1-based row number in ``rank_col``.

    A hot key sends at most ``n`` rows per input partition to its task. For small ``n``, Spark's
    window group limit ensures this. For larger ``n``, rows are first ranked per input partition.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = (
            f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_by)}"
        )
        ranked = input_df.withColumn(rank_col, F.expr(f"row_number() OVER ({window})"))
        return ranked.filter(f"{rank_col} <= {n}")

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_origin", F.spark_partition_id())
        df = rank_and_limit(with_partition_id, *keys, "_origin").drop("_origin")
    return rank_and_limit(df, *keys)


def select_rows_to_insert(
    source: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first ``source`` row for each key that is not already in ``target``.

    Existing keys are ranked with the source rows and sort first, so one shuffle handles both the
    deduplication and the anti join, and duplicates on either side are dropped before it.
    ``source`` is read twice.
    """
    existing = prefilter_by_keys(
        target.selectExpr(*keys, "false AS _new"), source, keys
    )
    unioned = source.withColumn("_new", F.lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    return top_n_per_key(unioned, keys, ["_new", *order_by]).filter("_new").drop("_new")


def mode_per_key(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the most frequent non-null value per key, independently for each string attribute.

    Ties go to the smallest value. Rows are pre-aggregated to their distinct combinations, so the
    input is read once regardless of the number of attributes.
    """
    combinations = df.groupBy(*keys, *attributes).agg(F.expr(f"sum({weight}) AS votes"))
    value_counts = (
        combinations.unpivot([*keys, "votes"], list(attributes), "attribute", "value")
        .groupBy(*keys, "attribute", "value")
        .agg(F.expr("sum(votes) AS votes"))
    )
    mode_exprs = [
        F.expr(
            "min_by(value, struct(-votes, value))"
            f" FILTER (WHERE attribute = '{name}' AND value IS NOT NULL) AS {name}"
        )
        for name in attributes
    ]
    return value_counts.groupBy(*keys).agg(*mode_exprs)
