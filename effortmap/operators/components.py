"""Connected components by iterative graph contraction, using a local union-find in each task.

Edges are sorted by node, so a task processes whole neighbourhoods, or whole regions when nearby
nodes have similar IDs. If tasks assign a node to different roots, those roots are connected in the
next, smaller graph. Roots are chosen by hash, which shrinks any graph by a constant factor per
iteration regardless of its diameter (Boegeholz, Brand and Todor, ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import materialize_with_metrics, spill
from effortmap.session import rows_per_task


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to each ``node`` in the edge list ``(a, b)``.

    The ID is that of an arbitrary node in the component, so an isolated node can use its own ID
    as its component.
    """
    root_mappings: list[DataFrame] = []
    while True:
        # A node has at most one root per chunk of edges, regardless of its degree.
        by_node = _find_local_roots(edges, seed=len(root_mappings)).groupBy("node")
        roots, metrics = materialize_with_metrics(
            by_node.agg(
                F.expr("min(root) AS leader"), F.expr("collect_set(root) AS roots")
            ),
            spill,
            disputes="count_if(size(roots) > 1)",
        )
        root_mappings.append(roots.select("node", "leader"))
        if not metrics["disputes"]:
            break
        edges = roots.selectExpr("leader AS a", "explode(roots) AS b").filter("a != b")

    labels = root_mappings.pop().toDF("node", "component")
    for mapping in reversed(root_mappings):
        joined = join_lookup(
            mapping, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Run union-find on each chunk of sorted edges and return the ``(node, root)`` pairs."""
    chunk_size = rows_per_task(edges.sparkSession)

    def union_find(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(np.concatenate([edges_pdf["a"], edges_pdf["b"]]))
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
        )
        a, b = np.split(np.argsort(hash_order)[codes], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return pd.DataFrame(
            {"node": nodes[hash_order], "root": nodes[hash_order[root]]}
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk: list[pd.DataFrame] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield union_find(pd.concat(chunk))
                chunk = []
        if chunk:
            yield union_find(pd.concat(chunk))

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").distinct()
    sorted_edges = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a", "b"
    )
    return sorted_edges.mapInPandas(
        process_partition, symmetric_edges.toDF("node", "root").schema
    )
