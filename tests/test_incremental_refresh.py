"""Test that an incremental refresh matches a full rebuild of all models from the updated store."""

import random

import pytest

from effortmap.incremental import refresh
from effortmap.incremental.refresh import UpdateCounts, refresh_incrementally
from effortmap.ingest.admission import is_eligible
from effortmap.ingest.store import RawStore
from effortmap.models.registry import MODELS, read_model
from effortmap.plans.layers import ResumableBuild
from effortmap.session import SHUFFLE_PARTITIONS_KEY
from tests.comparison import collect_sorted_rows
from tests.rows import at, make_message, record, table

BIRD_FIELDS = {
    "class_key": 212,
    "occurrence_status": "PRESENT",
    "has_geospatial_issue": False,
}


def collect_model_rows(warehouse):
    return {
        model: collect_sorted_rows(read_model(warehouse, model)) for model in MODELS
    }


def test_batched_failed_and_replayed_refreshes_match_full_rebuild(
    spark, warehouse, monkeypatch
):
    def run_refresh(*messages):
        feed_df = table(spark, "occurrence_feed", messages)
        return refresh_incrementally(warehouse, feed_df, is_eligible())

    store = RawStore(warehouse)
    seed_records = [
        *map(record, ("moves", "stays", "newer")),
        record("goes", species="Avis rara"),
    ]
    store.seed(
        table(
            spark,
            "occurrences",
            [*seed_records, record("newer", ingested_at=at(9), month=0)],
        )
    )
    ResumableBuild(warehouse, "first").run(store.read())
    first_batch = [
        make_message(1, "moves", latitude=1.0, last_interpreted=at(1), **BIRD_FIELDS),
        make_message(2, "goes", month=13, **BIRD_FIELDS),
    ]
    second_batch = [
        make_message(3, "moves", latitude=21.0, last_interpreted=at(1), **BIRD_FIELDS),
        make_message(4, "comes", **BIRD_FIELDS),
        make_message(5, "newer", latitude=1.0, **BIRD_FIELDS),
        make_message(6, "stays", latitude=1.0),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(refresh, "build_dimensions", lambda _: 1 / 0)
        run_refresh(*first_batch)
    assert run_refresh(*second_batch, *second_batch) == UpdateCounts(
        admitted=3, refused=1, changed=3
    )

    cells = collect_sorted_rows(
        read_model(warehouse, "silver_build"), "occurrence_id", "grid_cell"
    )
    assert cells == [
        ("comes", "50_10"),
        ("moves", "20_10"),
        ("newer", "50_10"),
        ("stays", "50_10"),
    ]
    assert collect_sorted_rows(read_model(warehouse, "dim_species"), "species") == [
        ("Avis una",)
    ]
    assert run_refresh(*first_batch, *second_batch).changed == 0
    incremental_rows = collect_model_rows(warehouse)
    ResumableBuild(warehouse, "second").run(store.read())
    assert collect_model_rows(warehouse) == incremental_rows


def test_unchanged_records_are_not_shuffled(spark, warehouse, as_if_large, shuffled_by):
    rng = random.Random(0)
    seed_records = [
        record(f"r{n}", institution_code=rng.randbytes(5000).hex()) for n in range(100)
    ]
    store = RawStore(warehouse)
    store.seed(table(spark, "occurrences", seed_records))
    ResumableBuild(warehouse, "first").run(store.read())
    feed_df = table(
        spark, "occurrence_feed", [make_message(1, "r0", latitude=1.0, **BIRD_FIELDS)]
    )
    assert shuffled_by(lambda: refresh_incrementally(warehouse, feed_df)) < 200_000
    for model in ("bronze_build", "silver_build", "fact_observations"):
        counts = collect_sorted_rows(
            read_model(warehouse, model), "count(*)", "count_if(latitude = 1)"
        )
        assert counts == [(100, 1)]


@pytest.mark.parametrize(("width", "buckets"), [(2, 3), (5, 3), (12, 12)])
def test_carried_over_rows_are_rebucketed_only_when_bucket_count_is_too_low(
    spark, warehouse, configure, width, buckets
):
    stored_df = warehouse.replace("lake.numbers", spark.range(50), "id")
    configure(SHUFFLE_PARTITIONS_KEY, width)
    stored_df = warehouse.replace(
        "lake.numbers", spark.range(50), "id", carried=stored_df
    )
    assert (
        f"INTO {buckets} BUCKETS" in warehouse.edition("lake.numbers").notes["layout"]
    )
    assert collect_sorted_rows(stored_df.groupBy("id").count()) == [
        (n, 2) for n in range(50)
    ]
