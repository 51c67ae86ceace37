"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path

import pytest

from effortmap.incremental.records import CurrentRecords
from effortmap.incremental.versions import messages_to_versions
from effortmap.models import cleaning, marts, queries
from effortmap.models.registry import build_model
from effortmap.operators.joins import join_lookup
from effortmap.plans.layers import build_dimensions
from effortmap.quality.checks import Unique, count_violations_by_index
from effortmap.quality.suite import WAREHOUSE_CHECKS
from effortmap.reports import cells, remedies
from effortmap.session import (
    BROADCAST_BYTES_KEY,
    BYTES_PER_TASK_KEY,
    SHUFFLE_PARTITIONS_KEY,
)
from effortmap.sources.tables import read_table
from effortmap.sources.warehouse import Warehouse
from effortmap.spatial import land


@pytest.fixture
def plan_of(configure, capsys):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(df):
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


@pytest.fixture
def clean(spark, odd_dir):
    return cleaning.read_clean_rows(spark, odd_dir)


def get_shuffle_keys(plan):
    return re.findall(r"- Exchange hashpartitioning\((.*?), \d+\)", plan)


def test_cell_counts_prune_columns_push_down_filters_and_minimize_shuffles(
    plan_of, clean
):
    plan = plan_of(cells.count_by_cell(clean))
    read_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert (
        read_columns
        == "occurrence_id species latitude longitude year month ingested_at".split()
    )
    pushed_filters = re.search(r"PushedFilters: \[(.*)\]", plan)[1]
    assert all(
        name in pushed_filters
        for name in ("latitude", "longitude", "species", "year", "month")
    )
    assert get_shuffle_keys(plan) == ["lat_bin, lon_bin", "occurrence_id"]


def test_skewed_ids_and_cells_are_limited_before_shuffle(plan_of, clean):
    plan = plan_of(remedies.downsample_cells(clean))
    assert re.search(r"WindowGroupLimit \[occurrence_id\].*, 1, Partial", plan)
    assert re.search(r"WindowGroupLimit \[grid_cell\].*, 27, Partial", plan)
    assert plan.count("FileScan") == 1


def test_staging_fact_and_uniqueness_check_avoid_shuffle(
    spark, odd_dir, warehouse, plan_of
):
    build_model(warehouse, "silver_build", read_table(spark, odd_dir, "occurrences"))
    fact_df = marts.fact_observations(build_model(warehouse, "staging_view"))
    models = {"fact": build_model(warehouse, "fact_observations")}
    assert "Exchange" not in plan_of(fact_df)
    assert "Exchange" not in plan_of(Unique("fact", "occurrence_id").bad_values(models))


@pytest.fixture
def written_plans(plan_of, monkeypatch):
    """Capture subsequent table writes and return a callable that gives their physical plans."""
    written_dfs = []
    original_replace = Warehouse.replace

    def replace_spy(warehouse, table, df, *layout):
        written_dfs.append(df)
        return original_replace(warehouse, table, df, *layout)

    monkeypatch.setattr(Warehouse, "replace", replace_spy)
    return lambda: "".join(map(plan_of, written_dfs))


def test_bias_metrics_shuffle_on_occurrence_id_once(spark, odd_dir, written_plans):
    queries.bias_metrics(spark, odd_dir)
    assert get_shuffle_keys(written_plans()).count("occurrence_id") == 1


def test_dimensions_and_staging_checks_each_share_a_scan(
    spark, odd_dir, warehouse, plan_of, written_plans
):
    build_model(warehouse, "silver_build", read_table(spark, odd_dir, "occurrences"))
    models = {"staging_view": build_model(warehouse, "staging_view")}
    build_dimensions(warehouse)
    assert "silver_occurrences" not in written_plans()
    checks = [check for check in WAREHOUSE_CHECKS if check.model in models]
    plan = plan_of(count_violations_by_index(checks, models))
    assert (plan.count("FileScan"), get_shuffle_keys(plan)) == (1, ["n"])


def test_bucket_count_scales_with_input_size(spark, odd_dir, warehouse, configure):
    configure(SHUFFLE_PARTITIONS_KEY, 3)
    configure(
        BYTES_PER_TASK_KEY, Path(odd_dir, "occurrences.parquet").stat().st_size // 6
    )
    silver_df = build_model(
        warehouse, "silver_build", read_table(spark, odd_dir, "occurrences")
    )
    assert len(silver_df.inputFiles()) == 8


def test_merged_records_join_bucketed_base_without_shuffle(
    spark, odd_dir, warehouse, plan_of
):
    records = CurrentRecords(warehouse)
    records.seed(read_table(spark, odd_dir, "occurrences"))
    versions_df = messages_to_versions(read_table(spark, odd_dir, "occurrence_feed"))
    records.table.merge(1, versions_df)
    for df in (records.table.read(), records.table.superseding(versions_df)):
        plan_above_base_scan = plan_of(df).partition("record_versions_base")[0]
        assert "Exchange" not in plan_above_base_scan.rpartition("SortMergeJoin")[2]


def test_fine_cell_ranking_does_not_shuffle_cells(plan_of, clean):
    assert get_shuffle_keys(plan_of(cells.rank_fine_grid_cells(clean))) == [
        "total_observations"
    ]


def test_spatial_joins_do_not_shuffle_records(spark, odd_dir, plan_of, clean):
    shapes_df, settlements_df = (
        read_table(spark, odd_dir, name) for name in ("land_shapes", "settlements")
    )
    continent_plan = plan_of(land.assign_continents_by_outline(clean, shapes_df))
    distance_plan = plan_of(land.compute_settlement_distances(clean, settlements_df))
    assert get_shuffle_keys(continent_plan) == ["occurrence_id"]
    assert get_shuffle_keys(distance_plan) == ["grid_cell", "occurrence_id"]
    assert not re.search("NestedLoop|Cartesian|Python", continent_plan + distance_plan)


@pytest.mark.parametrize(
    ("limit", "shuffled"), [(10_000, []), (1_000, ["id, _salt"] * 2)]
)
def test_lookup_is_broadcast_only_under_the_limit(
    spark, configure, plan_of, limit, shuffled
):
    configure(BROADCAST_BYTES_KEY, limit)
    joined_df = join_lookup(spark.range(999), spark.range(100), ["id"])
    assert get_shuffle_keys(plan_of(joined_df)) == shuffled
