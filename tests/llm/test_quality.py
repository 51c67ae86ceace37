"""Tests for the quality classifier, trained on clean and corrupted synthetic text."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from effortmap.llm.ftrl import FtrlSettings, sample_examples
from effortmap.llm.quality import fit_quality, score_quality, word_vectors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_dataframe,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"
SHARDED_FTRL = FtrlSettings(examples_per_shard=40)


def text_of(number: int) -> str:
    """Generate a text, corrupting every third one with uppercase exclamations or repeated words."""
    words = generate_text(number, 60).split()
    if number % 3:
        return " ".join(words)
    if number % 2:
        return " ".join(f"{word.upper()}!!" for word in words)
    return " ".join(word for word in words[:10] for _ in range(6))


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, map(text_of, range(180)))


@pytest.fixture(scope="module")
def labels(spark):
    return make_dataframe(
        spark, [(n, int(n % 3 > 0)) for n in range(120)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return fit_quality(docs, labels, learner=SHARDED_FTRL)


def test_classifies_held_out_texts(docs, model):
    scores = collect_by_doc_id(score_quality(docs, model), "score")
    assert [score >= 0.7 for score in scores[120:]] == [
        n % 3 > 0 for n in range(120, 180)
    ]


def test_model_does_not_depend_on_partitioning(docs, labels, model):
    repartitioned_model = fit_quality(
        docs.repartition(5), labels.orderBy(F.desc("doc_id")), learner=SHARDED_FTRL
    )
    np.testing.assert_allclose(repartitioned_model.weights, model.weights, atol=1e-6)


def test_score_matches_sigmoid_of_per_document_dot_product(spark, model):
    scores = collect_by_doc_id(
        score_quality(documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    for text, score in zip(EDGE_CASE_TEXTS, scores, strict=True):
        vector = word_vectors([(text or "").encode()], model.orders)
        margin = sum(
            model.weights[feature, 0] * value
            for feature, value in zip(vector.features, vector.values)
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_scores_long_text_without_truncation(spark, model):
    clean_prefix = generate_text("opening", 30_000)
    corrupted_text = " ".join(
        [clean_prefix, *(text_of(n) for n in range(3, 24_000, 6))]
    )
    scored_df = score_quality(documents(spark, [clean_prefix, corrupted_text]), model)
    clean_score, corrupted_score = collect_by_doc_id(scored_df, "score")
    assert corrupted_score < 0.5 < clean_score


def test_ftrl_updates_match_hand_computed_values():
    learner = FtrlSettings(alpha=1, beta=1, l1=0.1, l2=0.5)
    z, n = learner.step(np.zeros((1, 1)), np.zeros((1, 1)), np.ones(1), np.ones(1))
    assert (z.item(), n.item(), learner.weights(z, n).item()) == (-0.5, 0.25, 0.2)
    z, n = learner.step(z, n, np.ones(1), np.zeros(1))
    assert (z.item(), n.item()) == pytest.approx((0.001198, 0.552317), abs=1e-6)
    assert learner.weights(z, n).item() == 0


def test_scores_default_to_one_half_without_valid_labels(spark, docs):
    invalid_labels = make_dataframe(
        spark, [(0, None), (None, 1), (1, 2), (9999, 1)], LABELS_SCHEMA
    )
    assert set(
        collect_by_doc_id(
            score_quality(docs, fit_quality(docs, invalid_labels)), "score"
        )
    ) == {0.5}


@pytest.mark.parametrize("per_label, expected", [(False, 25), (True, 50)])
def test_sampling_respects_size_limit(docs, labels, per_label, expected):
    examples = sample_examples(docs, labels.toDF("doc_id", "label"), 25, per_label)
    assert examples.chosen == examples.rows.count() == expected
