"""Test that streaming jobs recover from mid-batch crashes and match a full batch run."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from effortmap.catalog import STREAM_JOBS
from effortmap.quality.checks import count_violations
from effortmap.quality.suite import WAREHOUSE_CHECKS
from effortmap.sources.tables import read_table
from effortmap.sources.warehouse import Warehouse
from effortmap.sql import standalone_sql
from effortmap.streaming.activity import Sessioniser, WindowCounter
from effortmap.streaming.loading import (
    SILVER_TABLE,
    SILVER_DELETIONS_TABLE,
    PageLoader,
    SilverUpserter,
)
from effortmap.streaming.monitoring import BiasReporter, ThresholdAlerter
from effortmap.streaming.replay import split_by_arrival
from tests.comparison import (
    assert_same_table,
    get_parquet_mtimes,
    collect_sorted_rows,
    run_sql,
)
from tests.rows import at, make_message, page, record, table


def land_and_process(job, *messages):
    """Write messages to the job's landing directory and process them."""
    job.landing.land(
        table(job.spark, job.landing.table, messages), f"{job.root}/landing"
    )
    job.follow(f"{job.root}/landing")


def crash_after(action):
    def run_and_crash(*args):
        action(*args)
        raise OSError("machine lost")

    return run_and_crash


def crash_and_restart(spark, name, data_dir, folder):
    """Verify recovery from a crash after the second batch is written but before Spark commits it."""
    job_class = STREAM_JOBS[name]
    root = f"{folder}/job"
    landing_dir = f"{folder}/landing"
    source_df = read_table(spark, data_dir, job_class.landing.table)
    first_df, second_df = split_by_arrival(
        source_df, job_class.landing.arrival_column, 2
    )
    job = job_class(Warehouse.private(spark, root))
    job.seed(read_table(spark, data_dir, "occurrences"))
    job.landing.land(first_df, landing_dir)
    job.follow(landing_dir)

    # Redeliver the first batch with the second to simulate an at-least-once source.
    job.landing.land(second_df.union(first_df), landing_dir)
    job.apply = crash_after(job.apply)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        job.follow(landing_dir)

    restarted_job = job_class(Warehouse.private(spark, root))
    restarted_job.follow(landing_dir)
    assert_same_table(
        restarted_job.result(), run_sql(data_dir, standalone_sql(f"stream_{name}"))
    )


@pytest.fixture(scope="module")
def restarts(spark, odd_dir, tmp_path_factory):
    """Return a future per job, run concurrently because they mostly wait on small-file I/O."""
    base_dir = tmp_path_factory.mktemp("streams")
    with ThreadPoolExecutor(len(STREAM_JOBS)) as pool:
        return {
            name: pool.submit(crash_and_restart, spark, name, odd_dir, base_dir / name)
            for name in STREAM_JOBS
        }


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_replayed_batch_and_redelivered_rows_are_counted_exactly_once(restarts, name):
    restarts[name].result()


@pytest.mark.parametrize("kind", [SilverUpserter, WindowCounter, Sessioniser])
def test_handles_batches_in_reverse_arrival_order(spark, odd_dir, warehouse, kind):
    job = kind(warehouse)
    feed_df = read_table(spark, odd_dir, "occurrence_feed")
    for batch_df in reversed(split_by_arrival(feed_df, "received_at", 3)):
        job.landing.land(batch_df, f"{job.root}/landing")
        job.follow(f"{job.root}/landing")
    assert_same_table(
        job.result(), run_sql(odd_dir, standalone_sql(f"stream_{job.name}"))
    )


def test_running_stream_picks_up_files_as_they_land(spark, warehouse, tmp_path):
    job = BiasReporter(warehouse)
    landing_dir = str(tmp_path / "landing")
    job.landing.land(table(spark, "occurrence_feed", [make_message(1)]), landing_dir)
    query = job.start(job.landing.stream(spark, landing_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        job.landing.land(
            table(spark, "occurrence_feed", [make_message(1), make_message(2)]),
            landing_dir,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "total_observations") == [(2,)]


def test_report_is_published_after_a_crash_between_table_writes(warehouse):
    job = BiasReporter(warehouse)
    land_and_process(job, make_message(1))
    job.tallies.write = crash_after(job.tallies.write)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        land_and_process(job, make_message(2))
    assert collect_sorted_rows(job.result(), "total_observations") == [(1,)]

    restarted_job = BiasReporter(warehouse)
    land_and_process(restarted_job, make_message(3))
    assert collect_sorted_rows(restarted_job.result(), "total_observations") == [(3,)]


def test_stale_message_does_not_restore_a_deleted_record(warehouse):
    job = SilverUpserter(warehouse)
    land_and_process(
        job,
        make_message(5, "dropped", species=None),
        make_message(2, "repaired", month=0),
    )
    land_and_process(job, make_message(4, "dropped"), make_message(6, "repaired"))
    assert collect_sorted_rows(job.result(), "occurrence_id", "message_id") == [
        ("repaired", 6)
    ]


def test_late_messages_are_deduplicated_and_stored_with_all_columns(spark, warehouse):
    job = WindowCounter(warehouse)
    late_message = make_message(
        1, last_interpreted=at(0), received_at=at(3, microseconds=1)
    )
    land_and_process(
        job,
        late_message,
        late_message,
        make_message(2, last_interpreted=at(0), received_at=at(3)),
    )
    expected_df = table(spark, "occurrence_feed", [late_message])
    assert collect_sorted_rows(
        job.late_messages.read().drop("batch")
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(job.result(), "on_time", "late") == [(1, 1)] * 7


def seen(message_id, event_day, arrival_day):
    return make_message(
        message_id, last_interpreted=at(event_day), received_at=at(arrival_day)
    )


def test_out_of_order_message_merges_two_sessions(warehouse):
    job = Sessioniser(warehouse)
    land_and_process(job, seen(1, 0, 0), seen(2, 2, 2), seen(4, 50, 50))
    land_and_process(job, seen(5, 51, 51))
    assert job.result().count() == 3
    land_and_process(job, seen(3, 1, 3), seen(1, 0, 0))
    sessions = collect_sorted_rows(
        job.result(), "session_start", "session_end", "messages"
    )
    assert sessions == [(at(0), at(2), 3), (at(50), at(51), 2)]


def test_silver_catalog_table_reflects_inserts_updates_and_deletes(spark, warehouse):
    def collect_table(name, *columns):
        return collect_sorted_rows(
            spark.table(warehouse.catalog_name(name)), "occurrence_id", *columns
        )

    job = SilverUpserter(warehouse)
    land_and_process(job, make_message(1, "a"), make_message(2, "b"))
    assert collect_table(SILVER_TABLE, "grid_cell") == [("a", "50_10"), ("b", "50_10")]
    land_and_process(job, make_message(3, "a", latitude=1.0))
    assert collect_table(SILVER_TABLE, "grid_cell") == [("a", "0_10"), ("b", "50_10")]
    job.table.compact_after = 3
    land_and_process(job, make_message(4, "b", species=None))
    assert (
        collect_table(SILVER_TABLE, "grid_cell"),
        collect_table(SILVER_DELETIONS_TABLE),
    ) == ([("a", "0_10")], [("b",)])

    checks = [check for check in WAREHOUSE_CHECKS if check.model == "silver_build"]
    models = {"silver_build": spark.table(warehouse.catalog_name(SILVER_TABLE))}
    assert list(count_violations(checks, models).values()) == [0] * 7


def corrupt_files(*directories):
    """Corrupt the Parquet files in the given directories so that subsequent reads fail."""
    for directory in directories:
        for file in get_parquet_mtimes(directory):
            file.write_text("unreadable")


def test_later_batches_do_not_rescan_seeded_ids(spark, warehouse):
    job = ThresholdAlerter(warehouse, cuts=(1, 2, 3))
    job.seed(table(spark, "occurrences", [record("stored")]))
    land_and_process(job, make_message(1))
    corrupt_files(job.known_keys.path)
    land_and_process(job, make_message(2, "stored"), make_message(3))
    assert collect_sorted_rows(job.result(), "threshold", "message_id") == [
        (1, 1),
        (2, 3),
    ]
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_page_stream_deduplicates_seeded_and_loaded_ids_without_full_scan(
    spark, warehouse
):
    def make_page(page_id, *ids):
        return page(page_id, [{"key": occurrence_id} for occurrence_id in ids])

    job = PageLoader(warehouse, id_field="key")
    job.seed(table(spark, "occurrences", [record("seeded")]))
    land_and_process(job, make_page(1, "first"))
    job.store.load(table(spark, "harvest_pages", [make_page(2, "loaded")]))
    corrupt_files(job.known_keys.path, f"{job.store.records.path}/batch=0")
    land_and_process(job, make_page(3, "seeded", "first", "second"))
    land_and_process(job, make_page(4, "loaded", "third"))
    expected = [(1, "first"), (2, "loaded"), (3, "second"), (4, "third")]
    assert collect_sorted_rows(job.result(), "page_id", "occurrence_id") == expected


def test_page_stream_parses_ids_once(spark, warehouse, tmp_path, capsys):
    job = PageLoader(warehouse)
    job.prepare(job.landing.stream(spark, str(tmp_path))).explain()
    assert capsys.readouterr().out.count("transform(") == 1


def test_pages_are_read_separately_from_ids_and_state_is_snapshotted(
    spark, warehouse, tmp_path
):
    job, partition_counts = PageLoader(warehouse), []
    job.seed(table(spark, "occurrences", [record("seeded")]))
    job.store.load = lambda pages, _known_ids: partition_counts.append(
        pages.rdd.getNumPartitions()
    )
    land_and_process(
        job, page(1, [{"occurrenceID": "seeded"}, {"occurrenceID": "new"}])
    )
    assert partition_counts == [1]
    assert {path.suffix for path in tmp_path.rglob("state/*/*/1.*")} == {".zip", ".crc"}
