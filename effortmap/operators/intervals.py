"""Running aggregates for integer interval sweeps that avoid sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortmap.operators.lineage import checkpoint

_BLOCK_SIZE = 1 << 16
_BITS_PER_LEVEL = 22


def with_preceding_max(
    df: DataFrame, group_col: str, position_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over the group's rows with a smaller ``position_col``.

    Positions must be 32-bit integers, unique within their group. They are split into blocks, and
    the maximum is carried across blocks through one summary row each, so no window partition
    exceeds 65,536 rows. ``df`` is read twice.
    """

    def preceding_window(order_col: str, *partition_cols: str):
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    with_block_id = df.withColumn(
        "_block", F.expr(f"floor({position_col} / {_BLOCK_SIZE})")
    )
    block_prefix_max = (
        with_block_id.groupBy(group_col, "_block")
        .agg(F.expr(f"max({value_col}) AS _carried"))
        .withColumn(
            "_carried", F.max("_carried").over(preceding_window("_block", group_col))
        )
    )
    max_within_block = F.max(value_col).over(
        preceding_window(position_col, group_col, "_block")
    )
    return (
        with_block_id.join(block_prefix_max, [group_col, "_block"])
        .withColumn(output_col, F.greatest("_carried", max_within_block))
        .drop("_block", "_carried")
    )


def with_running_total(df: DataFrame, bits: int = 64) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount``, and ``following``, the next position.

    Rows are ordered by ``position``; ``before`` is null for the first and ``following`` for the
    last. Positions must be unique integers of ``bits`` bits. They are split into blocks whose
    summaries are processed recursively, so no window partition exceeds about four million rows.
    """
    with_block_id = df.withColumn("_block", F.lit(0))
    if bits > _BITS_PER_LEVEL:
        block_id = F.shiftright("position", 64 - bits + _BITS_PER_LEVEL)
        with_block_id = checkpoint(df.withColumn("_block", block_id))
    block_window = Window.partitionBy("_block").orderBy("position")
    local_totals = with_block_id.withColumns(
        {
            "before": F.sum("amount").over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "following": F.lead("position").over(block_window),
        }
    )
    if bits <= _BITS_PER_LEVEL:
        return local_totals.drop("_block")

    block_summaries = with_block_id.groupBy(F.col("_block").alias("_summed")).agg(
        F.expr("min(position) AS position"), F.expr("sum(amount) AS amount")
    )
    block_offsets = with_running_total(
        block_summaries, bits - _BITS_PER_LEVEL
    ).selectExpr("_summed AS _block", "before AS _earlier", "following AS _next")
    return (
        local_totals.join(block_offsets, "_block")
        .withColumn("before", F.expr("coalesce(before + _earlier, before, _earlier)"))
        .withColumn("following", F.expr("coalesce(following, _next)"))
        .drop("_block", "_earlier", "_next")
    )
