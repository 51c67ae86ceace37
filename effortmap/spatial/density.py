"""Density-based clustering of records: DBSCAN on the sites of the 0.01-degree grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.grid import fine_grid_indexes
from effortmap.operators.components import connected_components
from effortmap.operators.joins import join_lookup
from effortmap.operators.lattice import find_nearby_pairs
from effortmap.operators.lineage import checkpoint

_SITE_KEYS = ["lat_index", "lon_index"]


def find_dense_clusters(
    clean_df: DataFrame, radius: int = 5, min_rows: int = 20
) -> DataFrame:
    """Return each site's observation count, core flag and, for core and border sites, hotspot.

    A site is core if at least ``min_rows`` records lie within ``radius`` grid units of it. Core
    sites connected within that radius form a hotspot, labelled by its smallest core site. Records
    are aggregated per site first, which bounds the number of neighbours regardless of density.
    """

    def join_within_radius(left: DataFrame, right: DataFrame) -> DataFrame:
        squared_distance = " + ".join(
            f"(a.{axis} - b.{axis}) * (a.{axis} - b.{axis})" for axis in _SITE_KEYS
        )
        return find_nearby_pairs(left, right, _SITE_KEYS, radius).filter(
            f"{squared_distance} <= {radius**2}"
        )

    sites = checkpoint(
        clean_df.withColumns(fine_grid_indexes())
        .groupBy(*_SITE_KEYS)
        .agg(F.expr("count(*) AS observations"))
    )
    # All sites in a tile are within the radius of each other, so use tiles as the graph's nodes.
    tile_size = math.isqrt(radius**2 // 2) + 1
    tile_key_sql = f"concat_ws(' ', {', '.join(f'floor({axis} / {tile_size})' for axis in _SITE_KEYS)})"
    flagged_sites = checkpoint(
        join_within_radius(sites, sites)
        .groupBy("a.lat_index", "a.lon_index", "a.observations")
        .agg(F.expr(f"sum(b.observations) >= {min_rows} AS is_core"))
        .withColumn("node", F.expr(tile_key_sql))
    )
    core_sites = flagged_sites.filter("is_core")
    # Deduplicate links per tile for core sites. Border sites are linked to hotspots individually.
    core_links = checkpoint(
        join_within_radius(flagged_sites, core_sites)
        .filter("NOT a.is_core OR a.node < b.node")
        .selectExpr(
            "if(a.is_core, a.node, NULL) AS node",
            "if(a.is_core, NULL, a) AS border",
            "b.node AS near_node",
        )
        .distinct()
    )
    edges = core_links.filter("node IS NOT NULL").selectExpr(
        "node AS a", "near_node AS b"
    )
    labels = _assign_hotspot_names(core_sites, connected_components(edges)).toDF(
        "near_node", "name"
    )
    candidates = flagged_sites.withColumn(
        "near_node", F.expr("if(is_core, node, NULL)")
    ).unionByName(
        core_links.filter("border IS NOT NULL").select("border.*", "near_node")
    )
    return (
        join_lookup(candidates, labels, ["near_node"], "left")
        .groupBy(*_SITE_KEYS, "observations", "is_core")
        .agg(
            F.expr("min(name).lat_index AS hotspot_lat_index"),
            F.expr("min(name).lon_index AS hotspot_lon_index"),
        )
    )


def _assign_hotspot_names(core_sites: DataFrame, components: DataFrame) -> DataFrame:
    """Label each tile that has core sites with the smallest core site in its component."""
    tiles = checkpoint(
        core_sites.groupBy("node")
        .agg(F.expr("min(struct(lat_index, lon_index)) AS first_site"))
        .join(components, "node", "left")
        .withColumn("component", F.expr("coalesce(component, node)"))
    )
    labels = tiles.groupBy("component").agg(F.expr("min(first_site) AS name"))
    return join_lookup(tiles, labels, ["component"]).select("node", "name")
