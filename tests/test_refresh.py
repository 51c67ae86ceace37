"""Tests for rerunning, stopping and resuming builds, and for building a single layer."""

from collections import Counter
from pathlib import Path

import pytest

from effortmap.ingest.admission import InsufficientRecordsError
from effortmap.ingest.store import RawStore
from effortmap.models.cleaning import silver
from effortmap.models.registry import MODELS, read_model
from effortmap.plans import refresh as weekly
from effortmap.plans.delivery import REPORTS, deliver_reports, read_report
from effortmap.plans.layers import (
    LAYER_OF,
    LAYERS,
    BuildStopped,
    ResumableBuild,
    build_layer,
)
from effortmap.plans.refresh import refresh
from effortmap.quality.checks import ChecksFailed
from effortmap.quality.suite import check_warehouse
from effortmap.sources.editions import VersionedStore
from effortmap.sources.warehouse import TableNotBuilt, Warehouse
from tests.comparison import get_parquet_mtimes, collect_sorted_rows
from tests.rows import page, record, table

RECORDS = [record(1), record(2, latitude=-3.0), record(3, month=13)]


@pytest.fixture
def raw(spark):
    return table(spark, "occurrences", RECORDS)


@pytest.fixture
def pages(spark):
    fields = {
        "species": "Avis nova",
        "decimalLatitude": 1,
        "decimalLongitude": 1,
        "year": 2020,
    }
    return table(
        spark, "harvest_pages", [page(0, [{"occurrenceID": 4, "month": 1, **fields}])]
    )


def collect_model_rows(warehouse):
    return {
        model: collect_sorted_rows(read_model(warehouse, model)) for model in MODELS
    }


def get_file_mtimes_by_table(warehouse, *layers):
    tables = (
        MODELS[model].table for model, layer in LAYER_OF.items() if layer in layers
    )
    return {name: get_parquet_mtimes(warehouse.home(name)) for name in tables}


def test_refresh_loads_only_below_threshold_and_is_idempotent(warehouse, raw, pages):
    RawStore(warehouse).seed(raw)
    first_run = refresh(warehouse, pages, threshold=4, strict=True)
    model_rows = collect_model_rows(warehouse)
    assert first_run.load.inserted == 1
    assert [
        len(model_rows[model]) for model in ("bronze_build", "fact_observations")
    ] == [4, 3]

    second_run = refresh(warehouse, pages, threshold=4)
    assert second_run.load is None and collect_model_rows(warehouse) == model_rows
    assert collect_sorted_rows(second_run.checks, "count(*)", "every(passed)") == [
        (37, True)
    ]

    dates_df = read_model(warehouse, "dim_date")
    warehouse.replace(MODELS["dim_date"].table, dates_df.filter("year = 2020"))
    with pytest.raises(
        ChecksFailed, match="fact_observations.date_key relationships: 2"
    ):
        check_warehouse(warehouse)


def test_reports_are_delivered_only_after_the_checks_pass(
    warehouse, raw, pages, monkeypatch
):
    def count_report_rows():
        return {name: read_report(warehouse, name).count() for name in REPORTS}

    def fail_checks(_warehouse):
        raise ChecksFailed({})

    RawStore(warehouse).seed(raw)
    refresh(warehouse, pages, threshold=0)
    monkeypatch.setattr(weekly, "check_warehouse", fail_checks)
    with pytest.raises(ChecksFailed):
        refresh(warehouse, pages, threshold=9)
    assert count_report_rows() == {"zscore_report": 2, "continent_summary": 2}
    deliver_reports(warehouse)
    assert count_report_rows() == {"zscore_report": 3, "continent_summary": 2}


def test_truncated_progress_marker_rebuilds_only_the_last_layer(spark, warehouse, raw):
    build = ResumableBuild(warehouse, "week 1")
    build.run(raw)
    mtimes_before = get_file_mtimes_by_table(warehouse, "bronze", "silver", "marts")
    latest_version_dir = (
        VersionedStore(spark, f"{warehouse.root}/_progress").latest().folder
    )
    # Simulate a truncated progress marker.
    Path(latest_version_dir.removeprefix("file:"), "_edition.json").write_text(
        '{"number": '
    )

    built_models = []
    build.run(raw, built_models.append)
    assert {LAYER_OF[model] for model in built_models} == {"metrics"}
    assert (
        get_file_mtimes_by_table(warehouse, "bronze", "silver", "marts")
        == mtimes_before
    )


def test_strict_refresh_stops_before_any_table_is_replaced(warehouse, raw, pages):
    RawStore(warehouse).seed(raw)
    with pytest.raises(InsufficientRecordsError):
        refresh(warehouse, pages, threshold=5, strict=True)
    assert not any(warehouse.has(model.table) for model in MODELS.values())


def test_stopped_build_resumes_from_persisted_progress(spark, warehouse, raw):
    def stop_before_fact(model):
        if model == "fact_observations":
            raise BuildStopped

    with pytest.raises(BuildStopped):
        ResumableBuild(warehouse, "week 1").run(raw, stop_before_fact)
    completed_mtimes = get_file_mtimes_by_table(warehouse, "bronze", "silver")

    built_models = []
    build = ResumableBuild(Warehouse.private(spark, warehouse.root), "week 1")
    build.run(raw, built_models.append)
    assert set(built_models) == {
        model for model in MODELS if LAYER_OF[model] in ("marts", "metrics")
    }
    assert build.finished_layers() == dict(zip(LAYERS, [1, 1, 1, 2, 2]))
    assert get_file_mtimes_by_table(warehouse, "bronze", "silver") == completed_mtimes
    assert ResumableBuild(warehouse, "week 2").finished_layers() == {}

    other_mtimes = get_file_mtimes_by_table(warehouse, "bronze", "silver", "metrics")
    mart_mtimes = get_file_mtimes_by_table(warehouse, "marts")
    build_layer(warehouse, "marts")
    assert (
        get_file_mtimes_by_table(warehouse, "bronze", "silver", "metrics")
        == other_mtimes
    )
    assert all(
        mtimes != mart_mtimes[name]
        for name, mtimes in get_file_mtimes_by_table(warehouse, "marts").items()
    )


def test_build_stops_after_a_layer_fails_three_attempts(warehouse, raw):
    attempts = Counter()

    def inject_failure(model):
        attempts[model] += 1
        if model == "silver_build" or attempts[model] < 3:
            raise OSError("storage is away")

    build = ResumableBuild(warehouse, "week 1")
    with pytest.raises(OSError):
        build.run(raw, inject_failure)
    assert attempts == {"bronze_build": 3, "silver_build": 3}
    assert build.finished_layers() == {"bronze": 1}


def test_layer_requires_upstream_layers(warehouse):
    with pytest.raises(TableNotBuilt, match="staging.occurrences"):
        build_layer(warehouse, "marts")


def test_staging_deduplicates_silver_to_latest_record_per_id(spark, warehouse, raw):
    newer_df = table(spark, "occurrences", [record(1, year=2025, month=1)])
    warehouse.replace(MODELS["silver_build"].table, silver(raw).union(silver(newer_df)))
    build_layer(warehouse, "staging")
    actual = collect_sorted_rows(
        read_model(warehouse, "staging_view"), "occurrence_id", "year"
    )
    assert actual == [("1", 2025), ("2", 2024)]
