"""Tests for the language model's exact counts, probability normalization and training."""

import math
import random
import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkFiles

from effortmap.llm import likelihood
from effortmap.llm import maxent as training
from effortmap.llm.likelihood import encode_corpus, fit_language_model, score_likelihood
from effortmap.llm.maxent import MaxEnt, MaxEntSettings
from effortmap.llm.queries import likelihood_scores
from effortmap.llm.sharing import MemoryMappedValue, share
from effortmap.sources.scratch import get_scratch_root
from effortmap.sql import standalone_sql
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    read_rows,
    run_sql,
    write_tables,
)

SMALL_MODEL_SETTINGS = MaxEntSettings(width=4, table_rows=1 << 12, steps=3)
BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def sentence(seed: int) -> str:
    """Generate word triples in which the first word determines the last and the middle is random."""
    rng = random.Random(seed)
    pair_ids = rng.choices("12345", k=20)
    return " ".join(f"open{n} fill{rng.randrange(900)} close{n}" for n in pair_ids)


TRAINING_TEXTS = [*map(sentence, range(150)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, TRAINING_TEXTS), SMALL_MODEL_SETTINGS, head_words=30
    )


def test_sample_counts_match_sql_and_context_improves_held_out_scores(
    spark, sample_dir
):
    doc_ids = [row["doc_id"] for row in read_rows(sample_dir, "documents")]
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [zlib.crc32(b"%d" % n) % 5 == 1 for n in doc_ids],
        }
    )
    scores = likelihood_scores(spark, sample_dir)
    expected = run_sql(sample_dir, standalone_sql("unigram_scores"), folds=folds)
    assert_same_table(scores.select(expected.column_names), expected)
    [(gain,)] = collect_sorted_rows(
        scores.filter("held_out"), "sum(score - base_score) / sum(n_tokens)"
    )
    assert gain > 0.1


def test_counts_are_exact_for_rare_words_and_edge_case_texts(
    spark, model, tmp_path, as_if_large
):
    texts = [*TRAINING_TEXTS, sentence(999), "never seen", "FILL7 ONE"]
    folds = pa.table(
        {
            "doc_id": range(len(texts)),
            "held_out": [t not in TRAINING_TEXTS for t in texts],
        }
    )
    corpus_dir = write_tables(tmp_path, documents=enumerate(texts))
    expected = run_sql(
        corpus_dir, standalone_sql("unigram_scores"), folds=folds
    ).select(BASE_COLUMNS)
    scores = score_likelihood(documents(spark, texts), model)
    assert_same_table(scores.select(*BASE_COLUMNS), expected)


def test_skip_gram_features_capture_non_adjacent_dependencies(spark, model):
    texts = ["open1 new close1 open2 new close2", "open1 new close2 open2 new close1"]
    scores = score_likelihood(documents(spark, texts), model)
    (matched_score, swapped_score), (matched_base, swapped_base) = collect_by_doc_id(
        scores, "score"
    ), collect_by_doc_id(scores, "base_score")
    assert matched_base == pytest.approx(swapped_base)
    assert matched_score > swapped_score + 1 and matched_score > matched_base + 2


def test_distinguishes_rare_context_and_target_words_in_large_vocabulary(spark):
    common_texts = [
        " ".join(f"w{n}" for n in range(start, 5000)) for start in range(60)
    ]
    rare_pair_texts = [
        f"ask{n} answer{n} w{copy_index}" for n in range(8) for copy_index in range(40)
    ]
    fitted_model = fit_language_model(
        documents(spark, [*common_texts, *rare_pair_texts]), head_words=4096
    )
    texts = ["ask1 answer1 ask2 answer2", "ask1 answer2 ask2 answer1"]
    matched_score, swapped_score = collect_by_doc_id(
        score_likelihood(documents(spark, texts), fitted_model), "score"
    )
    assert matched_score > swapped_score + 1


def test_every_word_has_a_symbol_and_weight_table_scales_with_corpus(
    spark, as_if_large
):
    settings = MaxEntSettings(width=4, table_rows=16, steps=1)
    small_model, large_model = (
        fit_language_model(documents(spark, TRAINING_TEXTS[:n]), settings)
        for n in (5, 50)
    )
    assert collect_sorted_rows(large_model.counts, "symbol") == [
        (n + 1,) for n in range(large_model.distinct_tokens)
    ]
    size_ratio = len(large_model.maxent.weights) / len(small_model.maxent.weights)
    assert size_ratio == pytest.approx(math.sqrt(10), rel=0.1)


def test_next_symbol_probabilities_sum_to_one(model):
    smoothed_counts = (
        np.array(
            [
                0,
                *(
                    count
                    for _, count in collect_sorted_rows(model.counts, "symbol", "count")
                ),
            ]
        )
        + 0.5
    )
    unigram_probs = smoothed_counts / smoothed_counts.sum()
    for context in ([], [3], [1, 0], [5, 2, 9]):
        sequences = np.array(
            [[*context, symbol] for symbol in range(len(unigram_probs))]
        )
        gains = model.maxent.log10_gains(
            sequences.ravel(), np.arange(len(sequences) + 1) * sequences.shape[1]
        )
        assert unigram_probs @ 10 ** gains.reshape(sequences.shape)[
            :, -1
        ] == pytest.approx(1, abs=1e-5)


def test_gradient_from_counts_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(7, 4))
    maxent = MaxEnt(
        MaxEntSettings(4, 7), rng.dirichlet(np.ones(4), 5), weights, np.arange(20)
    )
    symbols = rng.integers(0, 16, 60)
    offsets = np.array([0, 1, 25, 60])
    counts = np.zeros((2, 7, 4))
    maxent.add_counts(counts, symbols, offsets)
    baseline_gain = maxent.log10_gains(symbols, offsets).sum()
    for index in np.ndindex(weights.shape):
        perturbed_weights = weights.copy()
        perturbed_weights[index] += 1e-6
        perturbed_gain = (
            maxent._replace(weights=perturbed_weights)
            .log10_gains(symbols, offsets)
            .sum()
        )
        numerical_gradient = (perturbed_gain - baseline_gain) * math.log(10) / 1e-6
        assert numerical_gradient == pytest.approx(
            (counts[0] - counts[1])[index], abs=1e-3
        )


def test_model_does_not_depend_on_partitioning(spark, model):
    repartitioned_model = fit_language_model(
        documents(spark, TRAINING_TEXTS[::-1]).repartition(5), SMALL_MODEL_SETTINGS, 16
    )
    np.testing.assert_allclose(
        repartitioned_model.maxent.weights, model.maxent.weights, atol=1e-4
    )


def test_training_leaves_only_the_vocabulary_on_disk(spark):
    def list_scratch_and_shuffle_paths():
        spark_local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
        scratch_paths = Path(get_scratch_root(spark), "effortmap").glob("*")
        return {*scratch_paths, *spark_local_dir.glob("blockmgr-*/*/shuffle_*.data")}

    initial_paths = list_scratch_and_shuffle_paths()
    fitted_model = fit_language_model(
        documents(spark, TRAINING_TEXTS), SMALL_MODEL_SETTINGS, head_words=30
    )
    deadline = time.monotonic() + 5
    while (
        len(remaining_paths := list_scratch_and_shuffle_paths() - initial_paths) > 1
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert [path.name for path in remaining_paths] == [
        Path(fitted_model.counts.inputFiles()[0]).parent.name
    ]


def test_long_task_emits_only_large_counts_more_than_once(spark, model, monkeypatch):
    monkeypatch.setattr(training, "SYMBOL_CHUNK_BYTES", 1)
    monkeypatch.setattr(training, "_SYMBOLS_PER_SUM", 1)
    sequences = (
        np.random.default_rng(0).integers(1, 900, (20, 1500)).astype(training.SYMBOL)
    )
    sequences[:, 500:] = 1
    symbols_df = spark.createDataFrame(
        [(sequence.tobytes(),) for sequence in sequences], "symbols binary"
    )
    partial_counts_df = training._compute_partial_counts(
        symbols_df.coalesce(1), spark.sparkContext.broadcast(model.maxent)
    )
    counts = np.zeros((2, *model.maxent.weights.shape))
    model.maxent.add_counts(counts, sequences.ravel(), np.arange(21) * 1500)

    [(n_emitted_rows,)] = collect_sorted_rows(
        partial_counts_df, "sum(length(rows)) / 2"
    )
    assert 1 < n_emitted_rows / counts.any(axis=(0, 2)).sum() < 1.1
    observed, expected = counts.reshape(2, -1)
    update_bytes = b"".join(
        update
        for _, update in collect_sorted_rows(
            training._moves(partial_counts_df, SMALL_MODEL_SETTINGS, 1.0)
        )
    )
    expected_updates = (observed - expected) / (
        (observed + expected) / 2 + SMALL_MODEL_SETTINGS.damping
    )
    np.testing.assert_allclose(
        np.frombuffer(update_bytes, "<f4", len(expected_updates)),
        expected_updates,
        atol=1e-4,
    )


def test_tasks_bound_count_memory_and_do_not_copy_weights(spark, model, monkeypatch):
    original_add_counts = MaxEnt.add_counts
    max_bytes = model.maxent.weights.nbytes

    def add_counts_with_memory_check(self, counts, *args):
        if counts.nbytes > max_bytes or self.weights.flags.writeable:
            raise MemoryError("a task holds a table of its own")
        original_add_counts(self, counts, *args)

    monkeypatch.setattr(MaxEnt, "add_counts", add_counts_with_memory_check)
    monkeypatch.setattr(training, "_BYTES_PER_PART", 0.7 * max_bytes, raising=False)
    chunked_model = fit_language_model(
        documents(spark, TRAINING_TEXTS), SMALL_MODEL_SETTINGS, head_words=30
    )
    np.testing.assert_allclose(
        chunked_model.maxent.weights, model.maxent.weights, atol=1e-4
    )


def test_model_is_memory_mapped_from_mounted_dir_and_otherwise_broadcast(
    spark, model, tmp_path
):
    mounted_dir = tmp_path / "with space"
    mounted_dir.mkdir()
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.models.link./shared", tmp_path.as_uri())
    for uri, expected_type in [
        (f"file://{mounted_dir}", MemoryMappedValue),
        ("viewfs://models/shared", Broadcast),
    ]:
        shared_model = share(spark, model.maxent, uri)
        [executor_model] = (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _, shared=shared_model: shared.value)
            .collect()
        )
        assert isinstance(shared_model, expected_type)
        np.testing.assert_equal(tuple(executor_model), tuple(model.maxent))


def test_gradient_size_is_at_most_linear_in_corpus_size_on_any_cluster():
    for n_symbols in (10**8, 10**10, 10**12):
        n_weights = 7500 * math.isqrt(n_symbols)
        assert (
            training._choose_task_count(n_symbols, n_weights, cores=10**6) * n_weights
            < 9 * n_symbols
        )


def test_model_fitted_on_empty_corpus_scores_zero(spark):
    empty_model = fit_language_model(documents(spark, []), SMALL_MODEL_SETTINGS)
    actual = collect_sorted_rows(
        score_likelihood(documents(spark, [None, "a b"]), empty_model)
    )
    assert actual == [(0, 1, 0, 0, 0, 1), (1, 3, 0, 0, 0, 1)]


def test_training_and_scoring_share_one_vocabulary_lookup(spark, tmp_path, monkeypatch):
    texts = TRAINING_TEXTS[120:]
    original_lookup = likelihood._looked_up
    lookup_calls = []

    def record_lookup(docs, head):
        lookup_calls.append(head)
        return original_lookup(docs, head)

    monkeypatch.setattr(likelihood, "_looked_up", record_lookup)
    scores = likelihood_scores(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert len(lookup_calls) == 1
    train_texts = [
        text for n, text in enumerate(texts) if zlib.crc32(b"%d" % n) % 5 != 1
    ]
    expected_scores = score_likelihood(
        documents(spark, texts), fit_language_model(documents(spark, train_texts))
    )
    assert collect_by_doc_id(scores, "score") == pytest.approx(
        collect_by_doc_id(expected_scores, "score")
    )


def test_rejects_corpus_encoded_for_another_model(spark, model):
    corpus = encode_corpus(documents(spark, ["a b"]))
    with pytest.raises(ValueError, match="vocabulary"):
        score_likelihood(corpus, model)
    with pytest.raises(ValueError, match="steps"):
        fit_language_model(corpus, SMALL_MODEL_SETTINGS)


@pytest.mark.parametrize("spread", [0, 1])
def test_tasks_compute_same_counts_and_gains_without_calling_exp(
    tmp_path, monkeypatch, spread
):
    rng = np.random.default_rng(0)
    weights = rng.normal(0, spread, (50, 4))
    maxent = MaxEnt(
        MaxEntSettings(4, 50), rng.dirichlet(np.ones(4), 5), weights, np.arange(20)
    )
    batch = rng.integers(0, 16, 2000), np.array([0, 1, 25, 2000])
    reference_counts, chunked_counts = np.zeros((2, 2, 50, 4))
    maxent.add_counts(reference_counts, *batch)
    reference_gains = maxent.log10_gains(*batch)
    shared_model = MemoryMappedValue(maxent.for_tasks(), str(tmp_path))

    monkeypatch.setattr(np, "exp", None)
    for counts, count_type in zip(chunked_counts, ["observed", "expected"]):
        for row_slice in (slice(0, 20), slice(20, 50)):
            shared_model.value.add_counts(
                counts[None, row_slice], *batch, row_slice.start, (count_type,)
            )
    np.testing.assert_allclose(chunked_counts, reference_counts)
    np.testing.assert_allclose(shared_model.value.log10_gains(*batch), reference_gains)


def test_broadcast_model_has_exponentiated_weights(spark, model):
    broadcast_model = spark.sparkContext.broadcast(model.maxent.for_tasks())
    [executor_weights] = (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: broadcast_model.value.weights)
        .collect()
    )
    np.testing.assert_array_equal(executor_weights, np.exp(model.maxent.weights))


def test_scatter_add_handles_duplicate_rows_and_slot_collisions():
    rng = np.random.default_rng(0)
    row_indices = rng.integers(0, 9, (3, 40)) + training._SCATTER_SLOTS * rng.integers(
        0, 2, (3, 40)
    )
    values, (actual, expected) = rng.random((40, 2)), np.ones(
        (2, 2 * training._SCATTER_SLOTS, 2)
    )
    training._scatter_add_rows(
        actual, row_indices, values, np.empty(training._SCATTER_SLOTS, np.uint16)
    )
    np.add.at(expected, row_indices.ravel(), np.tile(values, (3, 1)))
    np.testing.assert_allclose(actual, expected)
