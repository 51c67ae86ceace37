"""Score documents by their likelihood under a language model trained on the corpus.

Texts are tokenized on ASCII whitespace, with A-Z lower-cased and an end-of-text token appended.
Each distinct training token has its own symbol (integer ID) in the maximum-entropy model, both as
target and as context. Counts use additive smoothing of 0.5, and all out-of-vocabulary words map to
one extra token.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only its head, a bounded set of
the most frequent tokens, is sent to tasks. The remaining rare tokens are looked up with a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from effortmap.llm.frames import chunks
from effortmap.llm.maxent import (
    SYMBOL_CHUNK_BYTES,
    MaxEnt,
    MaxEntSettings,
    partition_by_step,
    fit_maxent,
    unpack,
)
from effortmap.llm.sharing import share
from effortmap.llm.vocabulary import (
    UNSEEN,
    TokenizedBlocks,
    encode_blocks,
    count_tokens,
    tokenize_to_blocks,
    with_known_symbols,
)
from effortmap.operators.lineage import materialize_with_metrics, spill
from effortmap.session import eager_shuffle_cleanup
from effortmap.sources.scratch import WorkingCopy, ScratchFolder

_SMOOTHING = 0.5
_HEAD_WORDS = 1 << 18
_HEAD_WORD_BYTES = 64
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

# monotonically_increasing_id() stores the row index in these low bits, below the partition ID.
_POSITION_BITS = 33


class LanguageModel(NamedTuple):
    """A trained model and its vocabulary.

    ``counts`` holds the count and symbol of every training token, and ``head`` the most frequent
    tokens. ``histogram`` gives the ``count`` of tokens at each frequency (``uses``), highest first.
    """

    counts: DataFrame
    head: pa.Table
    histogram: pa.Table
    tokens: int
    distinct_tokens: int
    maxent: MaxEnt


class EncodedCorpus(NamedTuple):
    """Materialized, symbol-encoded ``texts`` and their vocabulary (see :class:`LanguageModel`)."""

    texts: WorkingCopy
    counts: DataFrame
    head: pa.Table
    histogram: pa.Table
    tokens: int
    distinct_tokens: int
    steps: int


def encode_corpus(
    docs: DataFrame,
    training: Column | bool = True,
    settings: MaxEntSettings = MaxEntSettings(),
    head_words: int = _HEAD_WORDS,
) -> EncodedCorpus:
    """Build a vocabulary from the rows where ``training`` is true, and encode all rows with it.

    To train on and score the same corpus, pass the result to both steps in place of the documents.
    The vocabulary lookup then runs once instead of twice.
    """
    id_cols = [name for name in docs.columns if name.lower() == "doc_id"]
    flagged_df = docs.select(*id_cols, F.lit(training).alias("training"), "text")
    with eager_shuffle_cleanup(docs.sparkSession):
        blocks = tokenize_to_blocks(flagged_df)
        with blocks.stored:
            stored_counts, metrics = materialize_with_metrics(
                count_tokens(blocks),
                WorkingCopy,
                tokens="coalesce(sum(count), 0)",
                distinct_tokens="count(*)",
            )
            with stored_counts as raw_counts:
                counts = _assign_symbols(raw_counts)
            histogram = _build_count_histogram(counts)
            head = _select_head_tokens(counts, head_words)
            stored = partition_by_step(
                encode_blocks(blocks, _looked_up(blocks, head), counts), settings
            )
    return EncodedCorpus(
        stored, counts, head, histogram, steps=settings.steps, **metrics
    )


def fit_language_model(
    docs: DataFrame | EncodedCorpus,
    settings: MaxEntSettings = MaxEntSettings(),
    head_words: int = _HEAD_WORDS,
) -> LanguageModel:
    """Train a model on every token of every row. A null text has only the end-of-text token.

    ``head_words`` limits how much of the vocabulary tasks hold, and affects only the query plan.
    An encoded corpus supplies its own head, and only its training rows are used.
    """
    if settings.width % 2:
        raise ValueError("width must be even")
    if not isinstance(docs, EncodedCorpus):
        corpus = encode_corpus(docs.select("text"), True, settings, head_words)
        with corpus.texts:
            return fit_language_model(corpus, settings)
    if docs.steps != settings.steps:
        raise ValueError("the corpus was encoded for another number of steps")
    maxent = fit_maxent(
        docs.texts.rows, _compute_smoothed_counts(docs.histogram), settings
    )
    return LanguageModel(
        docs.counts,
        docs.head,
        docs.histogram,
        docs.tokens,
        docs.distinct_tokens,
        maxent,
    )


def score_likelihood(
    docs: DataFrame | EncodedCorpus, model: LanguageModel
) -> DataFrame:
    """Score each document's likelihood under ``model``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the whole
    text, and ``base_score`` is its unigram baseline.

    A null or empty text has one token. A model trained on no data scores every text 0. Null IDs and
    duplicate rows are preserved, empty input gives no rows, and other columns are ignored. An
    encoded corpus must be the one the model was trained on, and all its rows are scored.
    """
    if not isinstance(docs, EncodedCorpus):
        blocks = tokenize_to_blocks(
            docs.select("doc_id", F.lit(False).alias("training"), "text")
        )
        encoded_df = encode_blocks(blocks, _looked_up(blocks, model.head), model.counts)
    elif docs.counts is model.counts:
        encoded_df = docs.texts.rows
    else:
        raise ValueError(
            "the corpus was encoded with another vocabulary than the model's"
        )
    texts = encoded_df.select("doc_id", "symbols")
    spark = texts.sparkSession
    probs = _compute_smoothed_counts(model.histogram)
    probs /= probs.sum()
    log_probs = np.log10(probs, out=probs)
    shared = share(
        spark, (model.maxent.for_tasks(), log_probs), ScratchFolder(spark, "model").path
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maxent, log10_unigram = shared.value
        for rows, symbols, bounds in _iter_symbol_chunks(batches):
            base_score = np.add.reduceat(log10_unigram.take(symbols), bounds[:-1])
            gain = np.add.reduceat(maxent.log10_gains(symbols, bounds), bounds[:-1])
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": np.diff(bounds),
                    "n_known": np.add.reduceat(
                        symbols != UNSEEN, bounds[:-1], dtype=np.int64
                    ),
                    "base_score": base_score,
                    "score": base_score + gain,
                }
            )

    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_SCORE_SCHEMA)])
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return texts.mapInArrow(score_batches, schema).withColumn("perplexity", perplexity)


def _looked_up(blocks: TokenizedBlocks, head: pa.Table) -> DataFrame:
    """Return each block's word list, with symbols resolved for the tokens in ``head``."""

    def look_up_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (with_known_symbols(batch, head) for batch in batches)

    word_lists_df = blocks.word_lists()
    return word_lists_df.mapInArrow(look_up_symbols, word_lists_df.schema)


def _iter_symbol_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each chunk of rows with its unpacked symbols and text boundary offsets."""
    for batch in batches:
        offset = 0
        for texts in chunks(batch["symbols"], SYMBOL_CHUNK_BYTES):
            yield batch.slice(offset, len(texts)), *unpack(texts)
            offset += len(texts)


def _assign_symbols(counts: DataFrame) -> DataFrame:
    """Assign each token a 1-based ``symbol``, ordered by descending count and then by token.

    Spark speeds up sorting with an eight-byte key prefix. Most tokens tie on a small count, so
    small counts are encoded in one byte, leaving the rest of the prefix for the token.
    """
    desc_count_expr = "if(count < 255, hex(255 - count), concat('00', hex(~count)))"
    keyed_df = counts.withColumn(
        "key", F.concat(F.unhex(F.expr(desc_count_expr)), "token")
    )
    sorted_df = keyed_df.orderBy("key").drop("key")
    ranked_df = spill(sorted_df.withColumn("id", F.monotonically_increasing_id()))
    partition_id = F.shiftright("id", _POSITION_BITS).cast("int")
    sizes = dict(ranked_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    symbol = F.lit(list(offsets))[partition_id] + F.col("id") % (1 << _POSITION_BITS)
    return ranked_df.select("token", "count", symbol.alias("symbol"))


def _build_count_histogram(counts: DataFrame) -> pa.Table:
    """Count the tokens at each frequency (``uses``), highest first, in under sqrt(2N) rows."""
    histogram = counts.groupBy(F.col("count").alias("uses")).count().toArrow()
    return histogram.sort_by([("uses", "descending")])


def _compute_smoothed_counts(histogram: pa.Table) -> np.ndarray:
    """Return the smoothed count of every symbol."""
    frequencies = np.repeat(histogram["uses"].to_numpy(), histogram["count"].to_numpy())
    return np.insert(frequencies, UNSEEN, 0) + _SMOOTHING


def _select_head_tokens(counts: DataFrame, size: int) -> pa.Table:
    """Return the ``size`` most frequent short tokens, breaking ties by token.

    A count histogram, which has under sqrt(2N) rows, gives the minimum count in the head. Tokens
    below that threshold are filtered out before the top-k sort.
    """
    short_tokens_df = counts.filter(F.length("token") <= _HEAD_WORD_BYTES)
    histogram = _build_count_histogram(short_tokens_df)
    thresholds = histogram["uses"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) >= size
    ]
    frequent_df = short_tokens_df.filter(
        F.col("count") >= int(thresholds.max(initial=0))
    )
    return frequent_df.orderBy(F.desc("count"), "token").limit(size).toArrow()
