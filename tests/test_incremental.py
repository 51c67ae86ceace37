"""Test that merge results are unaffected by batching, replays, failures and compaction."""

import pytest

from effortmap.incremental.cells import CellMetrics
from effortmap.incremental.records import CURRENT_RECORDS, CurrentRecords
from effortmap.incremental.versions import VersionedTable
from tests.comparison import collect_sorted_rows
from tests.rows import at, make_dataframe, make_message, record, table

SCHEMA = "occurrence_id string, species string"


def versions(spark, *rows):
    schema = f"{SCHEMA}, version_at timestamp, message_id bigint"
    return make_dataframe(
        spark,
        schema,
        [(key, species, at(day), message_id) for key, species, day, message_id in rows],
    )


def stop(*_):
    raise OSError("storage is away")


@pytest.mark.parametrize("compact_after", [2, 16])
def test_merge_keeps_latest_version_regardless_of_arrival_order(
    spark, warehouse, compact_after
):
    target = VersionedTable(warehouse, "current.t", SCHEMA, compact_after=compact_after)
    target.seed(
        versions(spark, ("tied", "start", 5, None), ("updated", "start", 5, None))
    )
    first_df = versions(
        spark, ("tied", "x", 5, 1), ("updated", None, 9, 2), ("new", "x", 1, 4)
    )
    second_df = versions(
        spark, ("updated", "stale", 8, 7), ("new", "y", 1, 5), ("new", "z", 1, 3)
    )

    batches = [(1, first_df), (1, second_df), (2, second_df), (3, first_df)]
    assert [target.merge(batch_id, batch_df) for batch_id, batch_df in batches] == [
        2,
        0,
        1,
        0,
    ]
    actual = collect_sorted_rows(
        target.read(), "occurrence_id", "species", "message_id"
    )
    assert actual == [("new", "y", 5), ("tied", "start", None), ("updated", None, 2)]


def test_catch_up_resumes_after_last_merged_week(spark, warehouse, monkeypatch):
    messages = [make_message(n, "one", received_at=at(7 * n)) for n in range(3)]
    feed_df = table(spark, "occurrence_feed", messages)
    interrupted = CurrentRecords(warehouse)
    interrupted.seed(table(spark, "occurrences", [record("one"), record("two")]))
    merge = interrupted.table.merge
    monkeypatch.setattr(
        interrupted.table,
        "merge",
        lambda n, *args: stop() if n > 1 else merge(n, *args),
    )
    with pytest.raises(OSError):
        interrupted.catch_up(feed_df)

    resumed = CurrentRecords(warehouse)
    assert resumed.catch_up(feed_df) == {"2026-06-28": 1, "2026-07-05": 1}
    assert resumed.catch_up(feed_df) == {}
    extended_feed_df = table(
        spark,
        "occurrence_feed",
        [*messages, make_message(9, "two", received_at=at(15))],
    )
    assert resumed.catch_up(extended_feed_df) == {"2026-07-05": 1}
    assert collect_sorted_rows(resumed.table.read(), "occurrence_id", "message_id") == [
        ("one", 2),
        ("two", 9),
    ]


def test_equal_size_extracts_from_same_week_are_both_merged(spark, warehouse):
    records = CurrentRecords(warehouse)
    records.seed(table(spark, "occurrences", [record("m1")]))
    for message_id in (1, 2):
        extract_df = table(spark, "occurrence_feed", [make_message(message_id)])
        assert records.catch_up(extract_df) == {"2026-06-21": 1}
    catalog_df = spark.table(warehouse.catalog_name(CURRENT_RECORDS))
    assert collect_sorted_rows(catalog_df, "occurrence_id", "message_id") == [
        ("m1", 1),
        ("m2", 2),
    ]


def test_cell_metrics_reflect_moved_records_after_failed_write(
    spark, warehouse, monkeypatch
):
    def make_feed(*messages):
        return table(spark, "occurrence_feed", messages)

    interrupted = CellMetrics(warehouse)
    records = [
        record(1),
        record(2, species="Avis dua"),
        record(3, latitude=1.0),
        record(4),
    ]
    interrupted.seed(table(spark, "occurrences", [*records, record(5, latitude=-40.0)]))
    monkeypatch.setattr(interrupted.metrics, "write", stop)
    with pytest.raises(OSError):
        interrupted.apply(
            make_feed(make_message(1, 3, latitude=21.0), make_message(2, 2, month=13))
        )

    resumed = CellMetrics(warehouse)
    resumed.apply(
        make_feed(
            make_message(3, "new", latitude=22.0, species="Avis tria"),
            make_message(0, 2),
        )
    )
    assert collect_sorted_rows(resumed.metrics.read()) == [
        ("-40_10", 1, 1, "Severely undersampled"),
        ("20_10", 2, 2, "Moderately undersampled"),
        ("50_10", 2, 1, "Moderately undersampled"),
    ]
