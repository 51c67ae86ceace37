"""Detect sightings published under multiple ids, which deduplication by id misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.functions.grid import has_valid_coordinates
from effortmap.functions.text import has_named_observer
from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import spill
from effortmap.operators.proximity import cluster_by_proximity


def find_duplicate_sightings(clean: DataFrame, kilometres: float = 1.0) -> DataFrame:
    """Cluster nearby records with the same species, named observer and date.

    Returns the records in groups of two or more. ``group_id`` is the group's smallest id.
    """
    # Observer lists can be thousands of characters long, so hash the composite key.
    event_key_sql = "md5(concat_ws(' ', year, month, day, length(species), species, observer_key)) AS event"
    sightings = spill(
        clean.filter(has_valid_coordinates() & has_named_observer())
        .filter("day IS NOT NULL")
        .selectExpr(
            event_key_sql, "occurrence_id", "institution_code", "latitude", "longitude"
        )
    )
    duplicate_keys = (
        sightings.groupBy("event").count().filter("count > 1").drop("count")
    )
    candidates = spill(join_lookup(sightings, duplicate_keys, ["event"], "semi"))
    clustered = cluster_by_proximity(candidates, "event", kilometres)
    groups = clustered.groupBy("cluster").agg(
        F.expr("min(occurrence_id) AS group_id"),
        F.expr("count(*) AS group_size"),
        F.expr("count(DISTINCT institution_code) AS institutions"),
    )
    return join_lookup(clustered, groups.filter("group_size > 1"), ["cluster"]).select(
        "occurrence_id", "group_id", "group_size", "institutions"
    )
