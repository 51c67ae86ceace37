"""Traverse hierarchies of any depth by pointer jumping, doubling the distance each iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from effortmap.operators.lineage import materialize_with_metrics


def resolve_lineages(nodes: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return the ``lineage`` of each unique ``key``: itself and its ancestors via ``parent_col``.

    A path ends at a null parent, at a parent with no row of its own (which is still included), or
    when it forms a cycle.
    """
    paths = nodes.selectExpr(
        key, f"array({key}) AS lineage", f"nullif({parent_col}, {key}) AS next"
    )
    while True:
        next_paths = paths.toDF("next", "rest", "after")
        extended = paths.join(next_paths, "next", "left").selectExpr(
            key,
            "array_union(lineage, coalesce(rest, array_compact(array(next)))) AS longer",
            "if(array_contains(longer, after), NULL, after) AS further",
        )
        paths, metrics = materialize_with_metrics(
            extended.toDF(key, "lineage", "next"), paths="count(next)"
        )
        if not metrics["paths"]:
            return paths.drop("next")


def resolve_roots(nodes: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return the root (``end``) of each unique ``key`` and the number of ``hops`` to reach it.

    A root is a row with a null parent. Both columns are null if the path contains a cycle or
    references a missing key.
    """
    paths = nodes.selectExpr(
        key,
        f"coalesce({parent_col}, {key}) AS end",
        f"if({parent_col} IS NULL, 0L, 1L) AS hops",
        f"{parent_col} IS NULL AS arrived",
    )
    prev_resolved_count = None
    while True:
        next_paths = paths.toDF("end", "further", "more_hops", "arrives")
        extended = paths.join(next_paths, "end", "left").selectExpr(
            key,
            "coalesce(further, end) AS end",
            "hops + coalesce(more_hops, 0) AS hops",
            "coalesce(arrives, false) AS arrived",
        )
        paths, metrics = materialize_with_metrics(extended, arrived="count_if(arrived)")
        if metrics["arrived"] == prev_resolved_count:
            return paths.selectExpr(
                key,
                "if(arrived, end, NULL) AS end",
                "if(arrived, int(hops), NULL) AS hops",
            )
        prev_resolved_count = metrics["arrived"]
