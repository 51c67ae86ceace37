"""Compute several grouped counts in one pass over a large table, and merge count tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.operators.lineage import spill


def merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum ``count`` across two tables, grouping by all other columns."""
    keys = [name for name in left.columns if name != "count"]
    return left.unionByName(right).groupBy(*keys).agg(F.expr("sum(count) AS count"))


def count_by_grouping_sets(
    df: DataFrame, *grouping_sets: Sequence[str]
) -> list[DataFrame]:
    """Return one DataFrame per grouping set, with each group's row count in ``tally``."""
    columns = list(
        dict.fromkeys(column for grouping in grouping_sets for column in grouping)
    )
    counts = spill(
        df.groupingSets([list(grouping) for grouping in grouping_sets], *columns).agg(
            F.expr("grouping_id() AS left_out"), F.expr("count(*) AS tally")
        )
    )

    def get_grouping_id(grouping: Sequence[str]) -> int:
        return int("".join("0" if column in grouping else "1" for column in columns), 2)

    return [
        counts.filter(f"left_out = {get_grouping_id(grouping)}").select(
            *grouping, "tally"
        )
        for grouping in grouping_sets
    ]
