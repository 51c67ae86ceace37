"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.llm.frames import with_text_results
from effortmap.llm.ftrl import (
    FtrlSettings,
    SparseRows,
    shard_examples,
    fit,
    ngram_vectors,
    sample_examples,
    sigmoid,
)
from effortmap.llm.windows import window_start_mask
from effortmap.llm.words import NON_WHITESPACE_TABLE, split_words

# Map each byte to its class: uppercase, lowercase, digit or whitespace. Punctuation is unchanged.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}{string.whitespace}".encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b" " * 6 + b"a" * 128,
)


class QualityModel(NamedTuple):
    """The n-gram ``orders`` and one weight for each hashed feature."""

    orders: tuple[int, ...]
    weights: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    orders: tuple[int, ...] = (1, 2),
    max_examples: int = 30_000,
    learner: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Train a binary classifier for ``label_col`` on at most ``max_examples`` labelled documents.

    Labels with a null id or a value other than 0 or 1 are ignored, and an id with conflicting
    labels is treated as 0. With no training examples, the model scores every text 0.5.
    """
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    examples = sample_examples(
        docs, int_labels.filter("label IN (0, 1)"), max_examples, False
    )
    weights = fit(
        shard_examples(examples, learner),
        {0: np.zeros(1), 1: np.ones(1)},
        lambda texts: word_vectors(texts, orders),
        learner,
    )
    return QualityModel(orders, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed solely from the document's full text.

    Null and empty texts get the intercept-only score. All rows are preserved, including
    duplicates, and empty input yields empty output. An existing ``score`` column is overwritten;
    other columns pass through.
    """

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        return [sigmoid(word_vectors(texts, model.orders).dot(model.weights)[:, 0])]

    return with_text_results(docs, "score double", score_batch)


def word_vectors(texts: list[bytes], orders: tuple[int, ...]) -> SparseRows:
    """Build n-gram feature vectors from lowercased words and word shapes.

    A shape encodes the class of a word's first and last character, and whether it repeats the
    previous word. This captures all-caps text, markup and repetition in out-of-vocabulary words.
    """
    words = split_words(texts, NON_WHITESPACE_TABLE)
    char_shapes = split_words(texts, _CHAR_SHAPE_TABLE)
    hashes = words.hashes()
    is_repeat = np.zeros(len(hashes), np.uint32)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & window_start_mask(words.bounds, 2)[
        :-1
    ]
    first = char_shapes.data[char_shapes.starts[:-1]]
    last = char_shapes.data[char_shapes.starts[1:] - 2]
    word_shapes = (is_repeat << 8 | first) << 8 | last
    return ngram_vectors([(hashes, words.bounds), (word_shapes, words.bounds)], orders)
