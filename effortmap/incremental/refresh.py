"""Incremental weekly job: upsert new and changed records into all models without a rebuild."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortmap.ingest.store import RawStore
from effortmap.models import cleaning, marts
from effortmap.models.registry import MODELS, read_model
from effortmap.operators.joins import BloomFilterSplitter
from effortmap.operators.lineage import materialize_with_metrics
from effortmap.operators.parallel import run_in_parallel
from effortmap.plans.layers import build_dimensions, build_layer
from effortmap.quality.suite import check_warehouse
from effortmap.sources.editions import VersionedStore
from effortmap.sources.scratch import WorkingCopy
from effortmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ID = ["occurrence_id"]


@dataclass(frozen=True)
class UpdateCounts:
    """Counts of distinct messages ``admitted`` and ``refused``, and of records ``changed``."""

    admitted: int
    refused: int
    changed: int


def refresh_incrementally(
    warehouse: Warehouse, feed: DataFrame, condition: Column | None = None
) -> UpdateCounts:
    """Apply messages matching ``condition`` (default: all) to a built warehouse and validate it.

    The latest message for an id replaces all its stored rows if it is newer than each of them.
    These messages are written to the raw store first, so a later full refresh gives the same
    result and the next run completes an interrupted one. Only these messages are cleaned; the
    other bronze, silver and fact rows are carried over. Raises if a quality check fails.
    Reapplying the same messages is a no-op.
    """
    is_admitted = (
        F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    )
    message_counts = dict(
        feed.groupBy(is_admitted).agg(F.count_distinct("message_id")).collect()
    )
    store = RawStore(warehouse)
    store.replace_by_newer(feed.filter(is_admitted))

    progress = VersionedStore(warehouse.spark, f"{warehouse.root}/_updates")
    next_batch = store.next_batch()
    replacements, metrics = materialize_with_metrics(
        store.replacements_since(progress.notes().get("next_batch", 0)),
        WorkingCopy,
        ids="count(*)",
    )
    with replacements as records:
        if metrics["ids"]:
            _upsert_into_models(warehouse, records)
    progress.note(next_batch=next_batch)

    counts = UpdateCounts(
        message_counts.get(True, 0), message_counts.get(False, 0), metrics["ids"]
    )
    log.info("%s", counts)
    check_warehouse(warehouse)
    return counts


def _upsert_into_models(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert raw ``records`` into every model, replacing all existing rows for their ids.

    The ids are joined per bucket or applied as a Bloom filter to avoid shuffling the stored rows.
    """
    ids = records.select(*_ID)
    hinted_ids = ids.hint("shuffle_hash")

    def upsert(name: str, rows: DataFrame) -> None:
        model = MODELS[name]
        stored = read_model(warehouse, name)
        if model.bucket_by:
            unchanged = stored.join(hinted_ids, _ID, "anti")
        else:
            possible_matches, unmatched = BloomFilterSplitter(ids, _ID).of(stored)
            unchanged = unmatched.unionByName(possible_matches.join(ids, _ID, "anti"))
        warehouse.replace(model.table, rows, model.bucket_by, carried=unchanged)

    bronze = cleaning.bronze(records)
    silver = cleaning.silver(bronze)
    run_in_parallel(
        warehouse.spark,
        partial(upsert, "bronze_build", bronze),
        partial(upsert, "silver_build", silver),
    )
    build_dimensions(warehouse)
    cleaned = read_model(warehouse, "silver_build").join(hinted_ids, _ID, "semi")
    upsert("fact_observations", marts.fact_observations(cleaning.staging(cleaned)))
    build_layer(warehouse, "metrics")
