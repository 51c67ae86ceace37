"""Find cells with similar species sets, for use as proxies where data is sparse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import checkpoint
from effortmap.operators.similarity import find_nearest_sets
from effortmap.session import shuffle_partitions
from effortmap.spatial.degree_grid import bin_to_degree_grid

_TASKS_PER_CELL = 2


def find_similar_cells(
    clean_df: DataFrame, min_species: int = 10, min_similarity: float = 0.2
) -> DataFrame:
    """Find nearest neighbours among one-degree cells with at least ``min_species`` species.

    The search is approximate, but almost always finds the best match or one close to it. The
    reported Jaccard similarity is exact. Matches below ``min_similarity`` are dropped.
    """
    cell_tokens = checkpoint(
        bin_to_degree_grid(clean_df)
        .selectExpr(
            "(lat_bin + 90) * 360 + lon_bin + 180 AS set_id",
            "xxhash64(species) AS token",
        )
        .distinct()
    )
    eligible_cells = (
        cell_tokens.groupBy("set_id").count().filter(f"count >= {min_species}")
    )
    partitioned_tokens = join_lookup(
        cell_tokens, eligible_cells, ["set_id"], "semi"
    ).repartition(
        shuffle_partitions(clean_df.sparkSession),
        "set_id",
        F.expr(f"pmod(token, {_TASKS_PER_CELL})"),
    )
    matches = find_nearest_sets(checkpoint(partitioned_tokens))
    return matches.filter(f"similarity >= {min_similarity}D").selectExpr(
        "int(set_id div 360) - 90 AS lat_bin",
        "set_id % 360 - 180 AS lon_bin",
        "int(match_id div 360) - 90 AS match_lat_bin",
        "match_id % 360 - 180 AS match_lon_bin",
        "similarity",
    )
