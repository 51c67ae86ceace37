"""Tests for the pipeline, using a synthetic corpus seeded with cases for each stage."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from effortmap.llm.tables import read_table
from effortmap.operators.lineage import spill
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import documents, generate_text, write_tables

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

BOILERPLATE_PASSAGE = generate_text("boilerplate", 100)
BENCHMARK_ITEM = generate_text("item", 20)
CLEAN_DOCS = {
    n: (generate_text(n, 150, lang), lang) for n, lang in enumerate(["en", "de"] * 10)
}
DIRTY_DOCS = {
    30: ("12 345", "en"),
    31: (None, None),
    40: CLEAN_DOCS[0],
    41: (CLEAN_DOCS[2][0].upper().replace(" ", "\n"), "en"),
    50: (f"{generate_text(50, 300)}<{BOILERPLATE_PASSAGE}>", "en"),
    51: (f"[{BOILERPLATE_PASSAGE}]{generate_text(51, 300)}", None),
    52: (BOILERPLATE_PASSAGE, "en"),
    60: (f"{generate_text(60, 150)} {BENCHMARK_ITEM}", "en"),
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    docs_by_id = CLEAN_DOCS | DIRTY_DOCS
    rows = [
        (n, text, lang, "web", len(text or ""))
        for n, (text, lang) in docs_by_id.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=rows,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_affects_only_its_target_rows(spark, planted_dir):
    column_names = (
        "score",
        "ambiguous",
        "row",
        "key",
        "place",
        "removed",
        "kept_text",
        "length",
    )
    conflicting_columns = dict.fromkeys(column_names, F.lit("own"))
    docs = read_table(spark, planted_dir, "documents").withColumns(conflicting_columns)
    expected = {row.doc_id: row.asDict() for row in docs.collect()}
    deduplicated_texts = {
        50: f"{generate_text(50, 300)}<>",
        51: f"[]{generate_text(51, 300)}",
    }
    expected_changes = [
        ((30, 31), {}),
        ((40, 41), {}),
        ((52,), deduplicated_texts),
        ((60,), {}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(STAGES, expected_changes):
        docs = spill(stage(spark, docs, planted_dir))
        expected = {n: row for n, row in expected.items() if n not in dropped_ids}
        for n, text in updated_texts.items():
            expected[n].update(text=text, n_chars=len(text))
        assert [row.asDict() for row in docs.orderBy("doc_id").collect()] == list(
            expected.values()
        )


def test_removes_duplicate_passage_of_many_short_words(spark, planted_dir):
    passage = " ".join(f"w{n}" for n in range(51))
    texts = [f"one {passage} two", f"three\n{passage}", passage, CLEAN_DOCS[0][0]]
    deduplicated_df = dict(STAGES)["suffix_array_dedup"](
        spark, documents(spark, texts), planted_dir
    )
    assert len(passage) < 400
    assert collect_sorted_rows(deduplicated_df) == [
        (0, "one  two"),
        (1, "three\n"),
        (3, CLEAN_DOCS[0][0]),
    ]


def test_run_packs_documents_retained_by_all_stages(spark, planted_dir):
    packed_df = run(spark, planted_dir)
    assert collect_sorted_rows(packed_df, "doc_id") == [
        (n,) for n in (*CLEAN_DOCS, 50, 51)
    ]
    assert packed_df.filter(
        "offset + length > 2048 OR length(ids) != 4 * length"
    ).isEmpty()


def test_run_on_edge_case_rows(spark, odd_corpus):
    doc_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            run(spark, odd_corpus).filter("piece = 0"), "doc_id"
        )
    ]
    expected_counts = {None: 1, 0: 1, 1: 2, 5: 0, 100: 0, 101: 0, (1 << 63) - 1: 1}
    assert {
        doc_id: doc_ids.count(doc_id) for doc_id in expected_counts
    } == expected_counts


def test_run_on_empty_tables(spark, empty_corpus):
    assert run(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize("name, rows", list(zip(dict(STAGES), [0, 1, 3, 3, 3])))
def test_each_stage_on_null_and_empty_texts(spark, odd_corpus, name, rows):
    blank_docs = read_table(spark, odd_corpus, "documents").filter(
        "text IS NULL OR text = ''"
    )
    assert dict(STAGES)[name](spark, blank_docs, odd_corpus).count() == rows
