"""Test that loads deduplicate by ID, account for every record, and are idempotent and resumable."""

import json
from datetime import UTC, datetime

import pytest

from effortmap.ingest import admission, harvests, periods
from effortmap.ingest.store import LoadCounts, RawStore
from effortmap.sources.documents import read_documents
from effortmap.sources.pages import land_pages, page_records, read_landed_pages
from effortmap.sources.tables import read_table
from tests.comparison import get_parquet_mtimes, collect_sorted_rows
from tests.rows import at, make_message, page, record, table


def with_id(*ids):
    return [{"occurrenceID": occurrence_id} for occurrence_id in ids]


@pytest.fixture
def store(spark, warehouse):
    raw_store = RawStore(warehouse)
    raw_store.seed(table(spark, "occurrences", [record("1"), record("1")]))
    return raw_store


def test_load_accounts_for_every_record_and_is_idempotent(spark, store):
    pages_df = table(
        spark,
        "harvest_pages",
        [
            page(
                0,
                [
                    *with_id(1),
                    {"occurrenceID": 2, "species": "first"},
                    None,
                    {"year": 5},
                ],
            ),
            page(1, [{"occurrenceID": "2", "species": "second"}, *with_id("3")]),
            page(2, with_id("lost"), http_status=503),
            page(3, page_offset=0, body=None),
        ],
    )
    initial_mtimes = get_parquet_mtimes(store.records.path)
    started_at = datetime.now(UTC)
    assert store.load(pages_df) == LoadCounts(batch=1, inserted=2, skipped=2, failed=22)
    assert store.load(pages_df) == LoadCounts(batch=2, inserted=0, skipped=4, failed=22)

    loaded = collect_sorted_rows(
        store.read_loaded(), "occurrence_id", "species", "ingested_at"
    )
    assert [row[:2] for row in loaded] == [("2", "first"), ("3", None)]
    assert all(started_at <= row[2] <= datetime.now(UTC) for row in loaded)
    assert collect_sorted_rows(store.read_bad_pages(), "page_id") == [(2,), (3,)]
    assert initial_mtimes.items() <= get_parquet_mtimes(store.records.path).items()


def test_resumed_load_does_not_drop_or_duplicate_records(spark, warehouse, store):
    rows = [page(n, with_id(f"r{n}")) for n in range(4)] + [
        page(5000, with_id("too far"))
    ]
    pages_df = table(spark, "harvest_pages", rows)
    assert store.load_range(pages_df, total=40).inserted == 2
    resumed_counts = RawStore(warehouse).load_range(
        pages_df, total=10**6, resume_from=20
    )
    assert (resumed_counts.inserted, resumed_counts.skipped) == (2, 1)
    expected = [("r0", 1), ("r1", 1), ("r2", 2), ("r3", 2)]
    assert (
        collect_sorted_rows(store.read_loaded(), "occurrence_id", "batch") == expected
    )


def test_landed_pages_round_trip(spark, odd_dir, tmp_path):
    pages_df = read_table(spark, odd_dir, "harvest_pages")
    land_pages(pages_df, str(tmp_path))
    assert collect_sorted_rows(
        read_landed_pages(spark, str(tmp_path))
    ) == collect_sorted_rows(pages_df)


def parse_page_bodies(spark, *bodies):
    pages = [page(n, body=body) for n, body in enumerate(bodies)]
    return page_records(table(spark, "harvest_pages", pages))


def test_numeric_ids_are_preserved_verbatim(spark, store):
    raw_ids = [
        "123456789.0",
        "1e3",
        "1.10",
        "1.1",
        "-0",
        "12345678901234567890123",
        "2E+999",
    ]
    records = ", ".join(f'{{"occurrenceID"\n: {raw_id}}}' for raw_id in raw_ids)
    pages_df = table(
        spark, "harvest_pages", [page(0, body=f'{{"results": [{records}]}}')]
    )
    outcome_counts = harvests.count_load_outcomes(pages_df, store.read()).first()
    assert store.load(pages_df).inserted == outcome_counts.inserted == len(raw_ids)
    assert collect_sorted_rows(store.read_loaded(), "occurrence_id") == sorted(
        zip(raw_ids)
    )


def test_only_json_objects_are_parsed_and_string_values_are_preserved(spark):
    # These edge-case pages are synthetic.
    text = 'a \\" \\\\ \\u0022 ", "species": 1.50, \U0001f426\n'
    actual_df = parse_page_bodies(
        spark,
        r'{"results":["{\"occurrenceID\":\"text\"}",{"occurrenceID":"m","x":{"a":1,"a":2}}]}',
        json.dumps({"results": ["{QoccurrenceIDQ:7}"]}).replace("Q", "\\u0022"),
        json.dumps({"results": [{"occurrenceID": text}]}),
        '{"results": [{"year": {"a": 1, "a": 2}, "occurrenceID": "after"}]}',
    )
    expected = [(0, None), (0, "m"), (1, None), (2, text), (3, "after")]
    assert collect_sorted_rows(actual_df, "page_id", "occurrence_id") == expected


def test_non_finite_literals_and_trailing_content_invalidate_page(spark):
    # These corrupt pages are synthetic.
    results = '"results": [{"occurrenceID": "a"}]'
    bodies = [
        '{"results": [{"occurrenceID": "a", "decimalLatitude": NaN}]}',
        f'{{"count": Infinity, {results}}}',
        f'{{{results}, "more": [-Infinity]}}',
        f'{{{results}}},{{"closed":1}}] junk',
        f'{{{results}}}],"more":[{{}}',
    ]
    assert collect_sorted_rows(
        parse_page_bodies(spark, *bodies), "good", "position"
    ) == [(False, None)] * len(bodies)


def test_coordinates_that_overflow_double_are_null(spark):
    body = '{"results": [{"decimalLatitude": 1e999, "decimalLongitude": "-1e999"}]}'
    assert collect_sorted_rows(
        parse_page_bodies(spark, body), "good", "latitude", "longitude"
    ) == [(True, None, None)]


def test_id_field_is_configurable(spark, warehouse):
    pages_df = table(
        spark, "harvest_pages", [page(0, [{"key": 1.50, "occurrenceID": "other"}, {}])]
    )
    store = RawStore(warehouse, id_field="key")
    assert collect_sorted_rows(
        harvests.count_load_outcomes(pages_df, store.read(), "key"), "inserted"
    ) == [(1,)]
    assert store.load(pages_df) == LoadCounts(batch=1, inserted=1, skipped=0, failed=1)
    assert collect_sorted_rows(store.read(), "occurrence_id") == [("1.5",)]
    profile_rows = collect_sorted_rows(
        harvests.profile_fields(pages_df, "key"), "field", "kept"
    )
    assert profile_rows == [("key", True), ("occurrenceID", False)]


def test_profile_counts_duplicate_json_keys_once_per_record_and_type(spark):
    # This malformed record is synthetic.
    body = '{"results": [{"year": 1, "year": 2.5, "year": "3"}, {"year": 4, "Year": null}]}'
    profile_df = harvests.profile_fields(
        table(spark, "harvest_pages", [page(0, body=body)])
    )
    assert collect_sorted_rows(profile_df, "field", "json_type", "records", "kept") == [
        ("Year", "null", 1, False),
        ("year", "number", 2, True),
        ("year", "string", 1, True),
    ]


def test_profile_ignores_json_syntax_inside_values(spark):
    # These edge-case records and corrupt pages are synthetic.
    edge_case_record = {
        'a "name"': '": {"x": 1}\\',
        "long": 'é"\n' * 100_000,
        "quoted": "true",
    }
    bodies = [
        json.dumps({"results": [edge_case_record, '{"inside": "text"}']}),
        '{"results": [{"media"\n: {"url": 1, "url": 2}}]}',
        '{"results": [{"escape": "\\q"}]}',
        '{"results": [{"newline": "\n"}]}',
    ]
    pages_df = table(
        spark, "harvest_pages", [page(n, body=body) for n, body in enumerate(bodies)]
    )
    assert collect_sorted_rows(
        harvests.profile_fields(pages_df), "field", "json_type"
    ) == [
        ('a "name"', "string"),
        ("long", "string"),
        ("media", "object"),
        ("quoted", "string"),
    ]


def test_read_documents_casts_types_and_requires_id(spark, tmp_path):
    export_path = tmp_path / "export.json"
    document = {
        "key": 7,
        "decimalLatitude": " 1.5",
        "year": 2020.9,
        "month": "May",
        "more": [1],
    }
    export_path.write_text(f"{json.dumps(document)}\n\n")
    columns = ["occurrence_id", "latitude", "year", "month", "species"]
    actual = collect_sorted_rows(
        read_documents(spark, str(export_path), "key"), *columns
    )
    assert actual == [("7", 1.5, 2020, None, None)]
    with pytest.raises(Exception, match="a document has no occurrenceID"):
        read_documents(spark, str(export_path)).collect()


def test_volume_check_counts_distinct_ids_and_raises_only_when_strict(spark):
    records_df = table(
        spark, "occurrences", [record(1), record(1), record(2, species=None)]
    )
    assert admission.check_min_volume(records_df, 2, strict=True)
    assert not admission.check_min_volume(records_df, 3)
    with pytest.raises(
        admission.InsufficientRecordsError, match="2 records are stored, 3 are needed"
    ):
        admission.check_min_volume(records_df, 3, strict=True)


def test_volume_check_is_exact_when_lower_bound_is_inconclusive(spark):
    records_df = spark.range(100_000).selectExpr("string(id % 50000) AS occurrence_id")
    passed = [
        admission.check_min_volume(records_df, threshold)
        for threshold in (0, 40_000, 50_000, 50_001)
    ]
    assert passed == [True, True, True, False]


def test_eligible_class_and_status_are_configurable(spark):
    messages = [
        make_message(
            n, class_key=key, occurrence_status=status, has_geospatial_issue=False
        )
        for n, (key, status) in enumerate(
            [(212, "PRESENT"), (7, "PRESENT"), (7, "ABSENT")]
        )
    ]
    eligible_df = admission.filter_eligible_messages(
        table(spark, "occurrence_feed", messages), 7, "ABSENT"
    )
    assert collect_sorted_rows(eligible_df, "message_id") == [(2,)]


def test_harvest_periods_have_no_gaps(spark):
    counts = {-900: 40, -30: 50, 0: 30, 1: None, 2: 250, 3: 10}
    batches = [(n, at(day), count) for n, (day, count) in enumerate(counts.items())]
    inventory_df = table(
        spark, "source_batches", [*batches, batches[0], (9, at(-30), 5)]
    )
    assert collect_sorted_rows(periods.plan_periods(inventory_df, limit=100)) == [
        (None, at(0), 3, 0, 95, 0),
        (at(0), at(2), 2, 1, 30, 0),
        (at(2), at(3), 1, 0, 250, 150),
        (at(3), None, 1, 0, 10, 0),
    ]
