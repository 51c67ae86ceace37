"""Logistic regression on hashed n-grams, trained by follow-the-regularised-leader updates.

The update is FTRL-Proximal (McMahan et al., KDD 2013). Shards are trained in parallel, and Spark
averages their states after each epoch (McDonald, Hall and Mann, NAACL 2010). Text hashes determine
shard assignment and example order, so the model does not depend on how the input is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortmap.llm.frames import chunks, text_bytes
from effortmap.llm.windows import hash_ngrams, text_index_per_symbol, window_start_mask
from effortmap.operators.lineage import checkpoint, materialize_with_metrics

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
_INTERCEPT = 0


class SparseRows(NamedTuple):
    """One sparse vector per text in CSR format: row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a (features, outputs) matrix and return a (texts, outputs) matrix."""
        products = np.empty((len(self.offsets) - 1, weights.shape[1]))
        for output, column in enumerate(weights.T):
            terms = column[self.features] * self.values
            products[:, output] = np.add.reduceat(terms, self.offsets[:-1])
        return products


class FtrlSettings(NamedTuple):
    """FTRL hyperparameters. The per-feature learning rate is ``alpha / (beta + sqrt(n))``."""

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3
    examples_per_shard: int = 2500

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(
        self, z: np.ndarray, n: np.ndarray, values: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the updated ``z`` and ``n`` for the features of one training example."""
        weights = self.weights(z, n)
        gradient = np.outer(
            values, sigmoid(np.einsum("f,fo->o", values, weights)) - targets
        )
        new_n = n + gradient**2
        return (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


class TrainingExamples(NamedTuple):
    """Training ``rows`` of ``text`` bytes and ``label``; ``chosen`` counts the sampled ids."""

    rows: DataFrame
    chosen: int


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def ngram_vectors(
    streams: Iterable[tuple[np.ndarray, np.ndarray]], orders: Sequence[int]
) -> SparseRows:
    """Build unit vectors from the square roots of hashed n-gram frequencies, plus an intercept.

    Each stream is a (symbols, bounds) pair for the same chunk of texts.
    """
    flat_indices = []
    for symbols, bounds in streams:
        rows = text_index_per_symbol(bounds).view(np.uint32) << FEATURE_BITS
        for order in orders:
            buckets = (hash_ngrams(symbols, order) >> (64 - FEATURE_BITS)).astype(
                np.uint32
            )
            ngrams = rows[: len(buckets)] | np.maximum(buckets, _INTERCEPT + 1)
            flat_indices.append(
                ngrams[window_start_mask(bounds, order)[: len(buckets)]]
            )
    intercepts = np.arange(len(bounds), dtype=np.uint32) << FEATURE_BITS
    flat_indices, counts = np.unique(
        np.concatenate([*flat_indices, intercepts[:-1]]), return_counts=True
    )
    offsets = np.searchsorted(flat_indices, intercepts)
    values = np.sqrt(
        counts / np.repeat(np.add.reduceat(counts, offsets[:-1]), np.diff(offsets))
    )
    values[offsets[:-1]] = 1
    return SparseRows(offsets, (flat_indices & (FEATURES - 1)).astype(np.intp), values)


def sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, per_label: bool
) -> TrainingExamples:
    """Sample the texts of at most ``limit`` ids from ``labels``, in total or per ``label``.

    Ids are sampled by hash. Null ids and labels are ignored, an id with several labels takes the
    minimum, and duplicate texts count once. With ``per_label``, the caller must limit the number
    of distinct labels.
    """
    labelled = checkpoint(
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .withColumn("stratum", F.col("label") if per_label else F.lit(0))
    )
    # Downsample to about twice the limit first, so that no task ranks an entire stratum.
    sample_window = Window.partitionBy("stratum").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    sampled, metrics = materialize_with_metrics(
        labelled.join(F.broadcast(labelled.groupBy("stratum").count()), "stratum")
        .filter(F.pmod(F.xxhash64("doc_id"), F.col("count")) < 2 * limit)
        .select("doc_id", "label", F.row_number().over(sample_window).alias("draw"))
        .filter(F.col("draw") <= limit),
        ids="count(*)",
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    return TrainingExamples(
        texts.join(F.broadcast(sampled), "doc_id").select("text", "label"),
        metrics["ids"],
    )


def fit(
    examples: TrainingExamples,
    targets: Mapping[object, np.ndarray],
    vectorise: Callable[[list[bytes]], SparseRows],
    settings: FtrlSettings,
) -> np.ndarray:
    """Fit a (features, outputs) weight matrix. ``targets`` maps each label to 0 or 1 per output.

    The rows of ``examples`` must come from :func:`shard_examples`.
    """
    z, n = np.zeros((2, FEATURES, len(next(iter(targets.values())))), np.float32)
    for _ in range(settings.epochs):
        epoch_task = _make_epoch_task(z, n, targets, vectorise, settings)
        states = examples.rows.mapInArrow(epoch_task, "cell long, z float, n float")
        mean_states = states.groupBy("cell").agg(F.avg("z"), F.avg("n")).toArrow()
        flat_indices, mean_z, mean_n = (
            column.to_numpy() for column in mean_states.columns
        )
        z.flat[flat_indices], n.flat[flat_indices] = mean_z, mean_n
    return np.asfortranarray(settings.weights(z, n))


def shard_examples(
    examples: TrainingExamples, settings: FtrlSettings
) -> TrainingExamples:
    """Assign each example a ``shard``, deduplicate, and checkpoint in training order."""
    n_shards = max(math.ceil(examples.chosen / settings.examples_per_shard), 1)
    sharded = (
        examples.rows.withColumn("shard", F.pmod(F.hash("text"), F.lit(n_shards)))
        .repartitionById(n_shards, "shard")
        .distinct()
        .sortWithinPartitions("shard", F.xxhash64("text"), "label")
    )
    return examples._replace(rows=checkpoint(sharded))


def _make_epoch_task(
    initial_z: np.ndarray,
    initial_n: np.ndarray,
    targets: Mapping[object, np.ndarray],
    vectorise: Callable[[list[bytes]], SparseRows],
    settings: FtrlSettings,
) -> Callable:
    """Build a task that trains each shard from the same state and emits the updated entries."""

    def iter_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in map(vectorise, chunks(texts)):
            for start, stop in pairwise(rows.offsets):
                yield rows.features[start:stop], rows.values[start:stop]

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shards = batch["shard"].to_pylist()
            labels = batch["label"].to_pylist()
            yield from zip(shards, labels, iter_vectors(batch["text"]))

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(iter_examples(batches), key=itemgetter(0)):
            z, n = initial_z.copy(), initial_n.copy()
            for _, label, (indices, values) in shard:
                z[indices], n[indices] = settings.step(
                    z[indices], n[indices], values, targets[label]
                )
            updated = np.flatnonzero(z != initial_z)
            yield pa.record_batch(
                {"cell": updated, "z": z.flat[updated], "n": n.flat[updated]}
            )

    return train_shards
