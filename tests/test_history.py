"""Test that record history (SCD Type 2) is independent of the order in which versions arrive."""

import random

import pytest

from effortmap.incremental.history import RecordHistory
from tests.comparison import collect_sorted_rows
from tests.rows import at, make_message, record, table


def feed(spark, *versions):
    rows = [
        make_message(n, "one", species=species, last_interpreted=timestamp)
        for n, species, timestamp in versions
    ]
    return table(spark, "occurrence_feed", rows)


@pytest.fixture
def history(spark, warehouse):
    record_history = RecordHistory(warehouse)
    seed_records = [
        record("one", species="a", ingested_at=at(0)),
        record("two", ingested_at=at(2)),
    ]
    record_history.seed(table(spark, "occurrences", seed_records))
    return record_history


def collect_timeline(history):
    df = history.read().filter("occurrence_id = 'one'")
    return collect_sorted_rows(df, "version", "species", "valid_from", "valid_to")


def test_late_arriving_version_splits_collapsed_duplicates(spark, history):
    history.update(feed(spark, (1, "a", at(5)), (2, "loses the tie", at(0))))
    assert collect_timeline(history) == [(1, "a", at(0), None)]
    history.update(feed(spark, (3, "b", at(2))))
    expected = [(1, "a", at(0), at(2)), (2, "b", at(2), at(5)), (3, "a", at(5), None)]
    assert collect_timeline(history) == expected

    snapshots = [
        collect_sorted_rows(history.as_of(at(day)), "species") for day in (-1, 1, 2, 9)
    ]
    assert snapshots == [[], [("a",)], [("Avis una",), ("b",)], [("Avis una",), ("a",)]]


def test_failed_update_is_recovered_by_next_update(
    spark, warehouse, history, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "replace", lambda *_, **__: 1 / 0)
        history.update(feed(spark, (1, "b", at(1))))
    RecordHistory(warehouse).update(feed(spark))
    assert collect_timeline(history) == [(1, "a", at(0), at(1)), (2, "b", at(1), None)]


def test_hot_key_versions_are_numbered_across_blocks(spark, history, as_if_large):
    species = "aaabbbbbbbbbbabcccccccaab"
    history.update(
        feed(spark, *((n, name, at(minutes=20 * n)) for n, name in enumerate(species)))
    )
    change_indices = [
        n for n, name in enumerate(species) if n == 0 or name != species[n - 1]
    ]
    boundaries = [*(at(minutes=20 * n) for n in change_indices), None]
    assert collect_timeline(history) == [
        (i + 1, species[n], *boundaries[i : i + 2])
        for i, n in enumerate(change_indices)
    ]


def test_single_version_records_are_not_shuffled(
    spark, warehouse, as_if_large, shuffled_by
):
    rng = random.Random(0)
    seed_records = [
        record(f"r{n}", species=rng.randbytes(5000).hex()) for n in range(100)
    ]
    history = RecordHistory(warehouse)
    seed_df = table(
        spark,
        "occurrences",
        [*seed_records, record("one", species="a", ingested_at=at(0))],
    )
    assert shuffled_by(lambda: history.seed(seed_df)) < 100_000
    assert shuffled_by(lambda: history.update(feed(spark, (1, "b", at(1))))) < 100_000
    assert collect_timeline(history) == [(1, "a", at(0), at(1)), (2, "b", at(1), None)]
    assert history.read().filter("version = 1 AND valid_to IS NULL").count() == len(
        seed_records
    )
