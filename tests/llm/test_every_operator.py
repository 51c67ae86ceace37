"""Tests shared by all operators: edge cases, empty tables, extra columns and physical plans."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from effortmap.llm import queries
from effortmap.llm.chat import expand_conversations
from effortmap.llm.decontamination import find_contamination
from effortmap.llm.language import fit_languages, identify_languages
from effortmap.llm.licences import scan_licences
from effortmap.llm.likelihood import fit_language_model, score_likelihood
from effortmap.llm.maxent import MaxEntSettings
from effortmap.llm.quality import fit_quality, score_quality
from effortmap.llm.repeats import remove_repeats
from effortmap.llm.simhash import near_duplicate_groups
from effortmap.llm.tables import read_table
from effortmap.llm.tokens import tokenize_to_pieces, resolve_tokenizer_path
from effortmap.llm.winnowing import with_fingerprints
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import make_dataframe, generate_text, read_rows, write_tables

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

QUERIES = [
    queries.quality_scores,
    queries.language_predictions,
    queries.simhash_groups,
    queries.benchmark_overlap,
    queries.licence_labels,
    queries.likelihood_scores,
    queries.packed_pieces,
    queries.repeated_bytes,
]

ONE_STEP_SETTINGS = MaxEntSettings(steps=1)
OPERATORS = {
    "quality": lambda docs: score_quality(docs, fit_quality(docs, docs)),
    "language": lambda docs: identify_languages(docs, fit_languages(docs)),
    "simhash": near_duplicate_groups,
    "winnowing": with_fingerprints,
    "decontamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "licences": scan_licences,
    "likelihood": lambda docs: score_likelihood(
        docs, fit_language_model(docs, ONE_STEP_SETTINGS)
    ),
    "tokens": lambda docs: tokenize_to_pieces(docs, resolve_tokenizer_path()),
    "repeats": remove_repeats,
}

CONFLICTING_COLUMN_NAMES = """
    Result result_ key score label count row start stop spans removed kept fingerprint fingerprints
    n_words findings stretches words width copies content anchor length pieces shard step tail a.b
""".split()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def results(spark, odd_corpus, empty_corpus):
    """Run each query on both corpora, concurrently because small jobs leave cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            (query, corpus_dir): pool.submit(
                lambda query_fn, path: query_fn(spark, path).toArrow(),
                query,
                corpus_dir,
            )
            for query in QUERIES
            for corpus_dir in (odd_corpus, empty_corpus)
        }


@pytest.mark.parametrize("query", QUERIES)
def test_returns_result_for_every_edge_case_row(results, odd_corpus, query):
    rows = [
        row
        for row in results[query, odd_corpus].result().to_pylist()
        if not row.get("piece")
    ]
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row["doc_id"] for row in read_rows(odd_corpus, "documents")
    )
    nullable_columns = {"doc_id", "component_id", "first_word", "last_word"}
    assert {
        name for row in rows for name, value in row.items() if value is None
    } <= nullable_columns
    assert all(value == value for row in rows for value in row.values())


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows_with_same_schema(
    results, odd_corpus, empty_corpus, query
):
    empty_result, edge_case_result = (
        results[query, corpus_dir].result() for corpus_dir in (empty_corpus, odd_corpus)
    )
    assert len(empty_result) == 0
    assert (empty_result.column_names, empty_result.schema.types) == (
        edge_case_result.column_names,
        edge_case_result.schema.types,
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_column_names_do_not_affect_results(spark, name):
    rows = [
        (n, f"MIT License {generate_text(n % 3, 90)}", f"l{n % 2}", n % 2)
        for n in range(4)
    ]
    docs = make_dataframe(
        spark, rows, "doc_id long, text string, lang string, quality int"
    )
    conflicting_df = docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.create_map(F.lit(1), F.lit("other")))
    )
    with ThreadPoolExecutor() as pool:
        expected_df, actual_df = pool.map(OPERATORS[name], [docs, conflicting_df])
    assert_same_rows(
        collect_sorted_rows(actual_df.select(expected_df.columns)),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize(
    "query, table, column, predicted",
    [
        (queries.quality_scores, "labels", "quality", "predicted"),
        (queries.language_predictions, "documents", "lang", "lang_pred"),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, table, column, predicted
):
    tables = {name: read_rows(sample_dir, name) for name in ("documents", "labels")}
    held_out = [
        row for row in tables[table] if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    ]
    true_labels = {row["doc_id"]: row[column] for row in held_out}
    for row, permuted_label in zip(held_out, sorted(true_labels.values())):
        row[column] = permuted_label
    permuted_tables = {
        name: [tuple(row.values()) for row in rows] for name, rows in tables.items()
    }
    baseline_df = query(spark, sample_dir)
    assert_same_rows(
        collect_sorted_rows(query(spark, write_tables(tmp_path, **permuted_tables))),
        collect_sorted_rows(baseline_df),
    )
    predictions = dict(
        baseline_df.filter("held_out").select("doc_id", predicted).collect()
    )
    assert sum(
        predictions[doc_id] == label for doc_id, label in true_labels.items()
    ) > 0.97 * len(true_labels)


def test_fingerprint_and_chat_plans_have_no_python_udfs_or_extra_shuffles(
    spark, sample_dir
):
    fingerprint_plan = get_physical_plan(
        with_fingerprints(read_table(spark, sample_dir, "documents"))
    )
    chat_plan = get_physical_plan(
        expand_conversations(read_table(spark, sample_dir, "conversations"))
    )
    assert (fingerprint_plan.count("Exchange"), chat_plan.count("Exchange")) == (0, 1)
    assert not any(
        keyword in fingerprint_plan + chat_plan
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_filtered_result_evaluates_udf_once_and_prunes_columns(spark, sample_dir):
    scanned_df = scan_licences(read_table(spark, sample_dir, "documents"))
    plan = get_physical_plan(
        scanned_df.filter("n_words > 5").select("doc_id", "findings")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
