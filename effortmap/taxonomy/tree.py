"""Traverse the taxonomic tree to aggregate subtrees and resolve synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.operators.dedup import top_n_per_key
from effortmap.operators.hierarchy import resolve_roots, resolve_lineages
from effortmap.operators.joins import join_lookup


def count_by_subtree(records: DataFrame, taxa: DataFrame) -> DataFrame:
    """Count the taxa, records and cells at or below each taxon. Records need a ``taxon_key``."""
    lineage = resolve_lineages(taxa, "taxon_key", "parent_key")
    cell_counts = join_lookup(
        records.groupBy("taxon_key", "grid_cell").count(), lineage, ["taxon_key"]
    )
    subtree_counts = (
        cell_counts.unionByName(lineage, allowMissingColumns=True)
        .withColumn("taxon_key", F.explode("lineage"))
        .groupBy("taxon_key")
        .agg(
            F.expr("count_if(grid_cell IS NULL) AS subtree_taxa"),
            F.expr("coalesce(sum(count), 0) AS observations"),
            F.expr("count(DISTINCT grid_cell) AS grid_cells"),
        )
    )
    return taxa.select("taxon_key", "taxon_rank", "taxon_name").join(
        subtree_counts, "taxon_key"
    )


def resolve_names(clean_df: DataFrame, taxa: DataFrame) -> DataFrame:
    """Resolve each recorded species name to its accepted taxon by following the synonym chain.

    The status is ``accepted``, ``synonym``, ``unmatched`` for a name that is not in the tree, or
    ``broken`` for a chain with a cycle or a dangling reference.
    """
    species_keys = top_n_per_key(
        taxa.filter("taxon_rank = 'SPECIES'"),
        ["taxon_name"],
        ["accepted_key IS NOT NULL", "taxon_key"],
    ).selectExpr("taxon_name AS species", "taxon_key")
    resolved_df = species_keys.join(
        resolve_roots(taxa, "taxon_key", "accepted_key"), "taxon_key"
    ).join(
        taxa.selectExpr("taxon_key AS end", "taxon_name AS accepted_name"),
        "end",
        "left",
    )
    name_counts = clean_df.groupBy("species").agg(F.expr("count(*) AS observations"))
    return name_counts.join(resolved_df, "species", "left").selectExpr(
        "species",
        "observations",
        """CASE WHEN taxon_key IS NULL THEN 'unmatched' WHEN hops IS NULL THEN 'broken'
                WHEN hops = 0 THEN 'accepted' ELSE 'synonym' END AS status""",
        "end AS accepted_key",
        "accepted_name",
        "hops",
    )
