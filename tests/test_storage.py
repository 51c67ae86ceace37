"""Test that tables expose only committed writes and can be recovered from storage alone."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from effortmap.operators.lineage import checkpoint, spill
from effortmap.sources import files
from effortmap.sources.batches import BatchLog, Snapshot
from effortmap.sources.scratch import WorkingCopy, get_scratch_root
from effortmap.sources.warehouse import TableNameConflict, TableNotBuilt, Warehouse
from tests.comparison import collect_sorted_rows


def simulate_write_failure(spark, write):
    """Call `write` with a DataFrame that raises on its last row, and assert that it fails."""
    df = spark.range(0, 50, numPartitions=1)
    with pytest.raises(Exception, match="disk full"):
        write(df.selectExpr("if(id < 49, id, raise_error('disk full')) AS id"))


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    assert log.write(1, spark.range(2)) == 2
    assert log.write(1, spark.range(9)) == 0
    simulate_write_failure(spark, lambda df: log.write(2, df))
    assert (log.batches(), log.next_batch()) == ([1], 2)

    log.write(2, spark.range(5, 6))
    assert collect_sorted_rows(log.read()) == [(0, 1), (1, 1), (5, 2)]
    assert collect_sorted_rows(log.read_before(2)) == [(0, 1), (1, 1)]


def test_snapshot_updates_from_previous_state_once_per_batch(spark, tmp_path):
    state = Snapshot(spark, str(tmp_path), "id bigint")
    assert (state.last_batch(), collect_sorted_rows(state.read())) == (None, [])
    state.write(0, spark.range(1))
    for batch_id in (1, 2, 2, 3):
        state.write(batch_id, state.read_before(batch_id).selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(state.read_before(3)) == [(20,)]
    simulate_write_failure(spark, lambda df: state.write(4, df))
    assert (state.last_batch(), collect_sorted_rows(state.read())) == (3, [(30,)])


@pytest.mark.parametrize("layout", [{}, {"bucket_by": "id"}, {"partition_by": "id"}])
def test_replacing_a_table_replaces_rows_and_schema(spark, warehouse, layout):
    for column in ("first", "second", "third"):
        df = spark.range(len(column)).selectExpr(f"1 AS {column}", "id")
        warehouse.replace("lake.t", df, **layout)
    sql_df = spark.sql(f"SELECT * FROM {warehouse.catalog_name('lake.t')}")
    reopened_df = Warehouse.private(spark, warehouse.root).read("lake.t")
    for result_df in (sql_df, reopened_df):
        assert (result_df.columns, collect_sorted_rows(result_df)) == (
            ["third", "id"],
            [(1, n) for n in range(5)],
        )


@pytest.mark.parametrize("bucket_by", [None, "id"])
def test_failed_replacement_leaves_the_table_unchanged(spark, warehouse, bucket_by):
    simulate_write_failure(spark, lambda df: warehouse.replace("lake.t", df, bucket_by))
    with pytest.raises(TableNotBuilt):
        warehouse.read("lake.t")

    warehouse.replace("lake.t", spark.range(2), bucket_by)
    simulate_write_failure(spark, lambda df: warehouse.replace("lake.t", df, bucket_by))
    assert collect_sorted_rows(spark.table(warehouse.catalog_name("lake.t"))) == [
        (0,),
        (1,),
    ]


def test_view_in_separate_catalog_reflects_table_replacement(spark, warehouse):
    warehouse.replace("lake.t", spark.range(1))
    warehouse.replace_view("staging.v", "SELECT id + 1 AS next FROM {source}", "lake.t")
    reader = Warehouse.private(spark, warehouse.root)
    assert collect_sorted_rows(reader.read("staging.v")) == [(1,)]
    for _ in range(2):
        warehouse.replace(
            "lake.t", warehouse.read("lake.t").selectExpr("id + 10 AS id")
        )
    assert collect_sorted_rows(reader.read("staging.v")) == [(21,)]


def test_table_stays_in_the_catalog_while_its_rows_are_replaced(spark, warehouse):
    name = warehouse.catalog_name("lake.t")
    warehouse.replace("lake.t", spark.range(1), "id")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES (witness = 'still here')")
    for num_rows in (2, 3):
        warehouse.replace("lake.t", spark.range(num_rows), "id")
        assert spark.table(name).count() == num_rows
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {name} (witness)").first().value == "still here"
    )


def test_name_conflict_does_not_overwrite_unrelated_table(spark, warehouse):
    spark.sql(f"CREATE DATABASE {warehouse.catalog_name('lake')}")
    spark.range(1).write.saveAsTable(warehouse.catalog_name("lake.t"))
    with pytest.raises(TableNameConflict):
        warehouse.replace("lake.t", spark.range(5))
    assert collect_sorted_rows(spark.table(warehouse.catalog_name("lake.t"))) == [(0,)]


def test_view_with_invalid_query_is_not_registered(spark, warehouse):
    warehouse.replace("lake.t", spark.range(1))
    with pytest.raises(AnalysisException):
        warehouse.replace_view("staging.v", "SELECT missing FROM {source}", "lake.t")
    assert not warehouse.has("staging.v")


def test_warehouse_root_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse.private(spark, str(tmp_path / "the team's store"))
    warehouse.replace("lake.t", spark.range(2), bucket_by="id")
    assert collect_sorted_rows(
        Warehouse.private(spark, warehouse.root).read("lake.t")
    ) == [(0,), (1,)]


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    # Simulate a truncated marker file.
    (tmp_path / "marker").write_text('{"number": ')
    assert files.read_marker(spark, str(tmp_path / "marker")) is None


def test_checkpoint_and_spill_use_the_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        str(checkpoint_dir) in file for file in spill(checkpointed_df).inputFiles()
    )


def test_working_copy_deletes_its_files_on_exit(spark):
    with WorkingCopy(spark.range(3)) as df:
        assert df.count() == 3
    assert not any(files.exists(spark, file) for file in df.inputFiles())


def test_scratch_root_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
