"""The weekly refresh pipeline, from the minimum volume check to report delivery."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from effortmap.ingest.admission import MINIMUM_RECORDS, check_min_volume
from effortmap.ingest.store import LoadCounts, RawStore
from effortmap.plans.delivery import deliver_reports
from effortmap.plans.layers import ResumableBuild
from effortmap.quality.suite import check_warehouse
from effortmap.sources.documents import DEFAULT_ID_FIELD
from effortmap.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """``load`` is None if the volume threshold was already met; ``checks`` has a row per check."""

    load: LoadCounts | None
    checks: DataFrame


def refresh(
    warehouse: Warehouse,
    pages: DataFrame,
    threshold: int = MINIMUM_RECORDS,
    strict: bool = False,
    build_id: str | None = None,
    retry_delay_seconds: float = 0,
    id_field: str = DEFAULT_ID_FIELD,
    deliver: bool = True,
) -> RefreshResult:
    """Load ``pages`` if the store has under ``threshold`` ids, then rebuild and check all layers.

    The weekly reports are published last, unless ``deliver`` is False. ``id_field`` names the
    JSON field that holds the record id.

    With ``strict``, the run fails before any table is replaced if the store is still below the
    threshold. Pass the ``build_id`` of a failed run to resume it. Any failure raises and skips the
    remaining steps, leaving the previous reports in place.
    """
    store = RawStore(warehouse, id_field)
    load_counts = None
    if not check_min_volume(store.read(), threshold):
        load_counts = store.load(pages)
        if strict:
            check_min_volume(store.read(), threshold, strict=True)
    ResumableBuild(warehouse, build_id or uuid.uuid4().hex, retry_delay_seconds).run(
        store.read()
    )
    check_results = check_warehouse(warehouse)
    if deliver:
        deliver_reports(warehouse)
    return RefreshResult(load_counts, check_results)
