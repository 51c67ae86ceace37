"""Test that widening the year range rewrites only changed partitions and matches a full rebuild."""

import pytest

from effortmap.models.cleaning import silver
from effortmap.plans.backfill import YearlySilver
from effortmap.session import YearRange
from effortmap.sources.warehouse import Warehouse
from tests.comparison import get_parquet_mtimes, collect_sorted_rows
from tests.rows import at, record, table

NARROW = YearRange(2000, 2025)
WIDE = YearRange(1990, 2026)
VERSIONS = {
    "stays": [2010],
    "moves": [2020, 2026],
    "older": [2010, 1995],
    "new": [1999],
}


@pytest.fixture
def raw(spark):
    rows = [
        record(occurrence_id, year=year, ingested_at=at(day))
        for occurrence_id, years in VERSIONS.items()
        for day, year in enumerate(years)
    ]
    return table(spark, "occurrences", rows)


@pytest.fixture
def yearly(warehouse, raw):
    yearly_silver = YearlySilver(warehouse)
    yearly_silver.build(raw, NARROW)
    return yearly_silver


def assert_matches_full_rebuild(yearly, raw):
    reopened = YearlySilver(Warehouse.private(raw.sparkSession, yearly.warehouse.root))
    expected_df = silver(raw, WIDE)
    for actual_df in (yearly.read(), reopened.read()):
        assert collect_sorted_rows(
            actual_df, *expected_df.columns
        ) == collect_sorted_rows(expected_df)


def test_rewrites_only_changed_year_partitions(warehouse, raw, yearly):
    table_path = warehouse.edition(yearly.table).folder
    initial_mtimes = get_parquet_mtimes(f"{table_path}/year=2010")
    assert yearly.widen(raw, WIDE) == [1999, 2020, 2026]
    assert (
        initial_mtimes
        and get_parquet_mtimes(f"{table_path}/year=2010") == initial_mtimes
    )
    assert_matches_full_rebuild(yearly, raw)

    backfilled_mtimes = get_parquet_mtimes(table_path)
    assert (
        yearly.widen(raw, WIDE) == []
        and get_parquet_mtimes(table_path) == backfilled_mtimes
    )
    with pytest.raises(ValueError, match="build the table anew"):
        yearly.widen(raw, NARROW)


def test_interrupted_backfill_completes_on_retry(warehouse, raw, yearly, monkeypatch):
    def replace_one_partition_then_fail(name, df, years):
        Warehouse.replace_partitions(warehouse, name, df.filter("year = 2026"), [2026])
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "replace_partitions", replace_one_partition_then_fail)
        yearly.widen(raw, WIDE)
    assert get_parquet_mtimes(f"{warehouse.edition(yearly.table).folder}/_years")
    assert yearly.widen(raw, WIDE) == [1999, 2020, 2026]
    assert_matches_full_rebuild(yearly, raw)
