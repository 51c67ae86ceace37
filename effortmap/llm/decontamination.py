"""Detect benchmark passages in training documents using winnowing.

Both sides keep the minimum k-gram hash of each word window, so a shared window has the same
fingerprint in both. The fingerprints are joined, each match is expanded to its surrounding windows,
and those are compared word for word. There are no false negatives or false positives.

A fixed-size bitmap of the benchmark fingerprints filters out nearly all training fingerprints on
the map side. The corpus is read once and its texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.llm.frames import (
    merge_spans,
    row_key,
    unique_column_name,
    with_text_results,
)
from effortmap.llm.windows import (
    FingerprintSegments,
    group_by_text,
    text_index_at,
    winnow,
)
from effortmap.llm.words import ALPHANUMERIC_TABLE, Words, split_words
from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import materialize_with_metrics, spill

_BITMAP_WORDS = 1 << 20
_WINNOWED_SCHEMA = "n_words long, stretches array<struct<start long, width long, fingerprint long, words binary>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, contaminated ``spans`` and sorted ``item_ids`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter.
    A word is contaminated if it falls within any occurrence of a window. Spans are maximal and use
    zero-based word offsets.

    Null texts and texts without words match nothing. Rows of ``benchmark`` that share an
    ``item_id`` are one item. An item with a null id still matches but is omitted from ``item_ids``.
    Duplicate documents are preserved. An empty benchmark matches nothing, empty ``docs`` produces
    no rows, and extra columns are ignored.
    """
    scanned, matches = _find_shared_windows(docs, benchmark, window_words)
    matches = spill(matches)
    items = matches.groupBy("key").agg(
        F.expr("sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids")
    )
    return scanned.join(
        merge_spans(matches).join(items, "key"), "key", "left"
    ).selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    _, matches = _find_shared_windows(docs, benchmark, window_words)
    key = unique_column_name(docs, "key")
    contaminated = matches.select(F.col("key").alias(key)).distinct()
    return join_lookup(
        docs.withColumn(key, row_key(docs)), contaminated, [key], "anti"
    ).drop(key)


def _find_shared_windows(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``key`` and ``n_words``, and the windows that match the benchmark."""
    if window_words < 1:
        raise ValueError("window_words must be positive")

    def is_item_window(
        words: Words, width: int, segments: FingerprintSegments
    ) -> np.ndarray:
        return (
            np.minimum(words.counts(), window_words)[
                text_index_at(words.bounds, segments.start)
            ]
            == width
        )

    items = benchmark.select("item_id", "text")
    test_segments, metrics = materialize_with_metrics(
        _with_winnowed_segments(
            items, range(1, window_words + 1), is_item_window
        ).select("item_id", F.inline("stretches")),
        spill,
        widths="collect_set(width)",
    )
    bitmap = _build_fingerprint_bitmap(test_segments)

    def is_candidate(
        _words: Words, _width: int, segments: FingerprintSegments
    ) -> np.ndarray:
        return (
            bitmap[(segments.fingerprint >> 6) % _BITMAP_WORDS]
            >> (segments.fingerprint & 63)
            & 1
            > 0
        )

    keyed = docs.select(row_key(docs).alias("key"), "text")
    scanned = spill(
        _with_winnowed_segments(
            keyed, metrics["widths"] or [window_words], is_candidate
        ).drop("text")
    )
    train_segments = scanned.select("key", F.inline("stretches"))
    candidates = join_lookup(
        train_segments,
        test_segments.select("fingerprint").distinct(),
        ["fingerprint"],
        "semi",
    )
    test_windows = (
        _explode_windows(test_segments)
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    matches = join_lookup(_explode_windows(candidates), test_windows, ["words"])
    return scanned.drop("stretches"), matches.select("key", "start", "stop", "item_ids")


def _with_winnowed_segments(
    texts: DataFrame,
    widths: Iterable[int],
    predicate: Callable[[Words, int, FingerprintSegments], np.ndarray],
) -> DataFrame:
    """Add ``n_words`` and ``stretches``, the segments that satisfy ``predicate``.

    A segment is a fingerprint with its surrounding words.
    """

    def winnow_chunk(chunk: list[bytes]) -> list:
        words = split_words(chunk, ALPHANUMERIC_TABLE)
        hashes = words.hashes()
        tables = []
        for width in widths:
            segments = winnow(hashes, words.bounds, width, gram=width // 2 + 1)
            table = np.column_stack(
                [*segments[:3], np.full(len(segments.start), width)]
            )
            tables.append(table[predicate(words, width, segments)])
        table = np.concatenate(tables)
        start, stop, fingerprint, width = table[np.argsort(table[:, 0])].T
        phrases = pa.array(words.phrases(start, stop), pa.binary())
        return [
            words.counts(),
            group_by_text(
                words.bounds, start, width=width, fingerprint=fingerprint, words=phrases
            ),
        ]

    return with_text_results(texts, _WINNOWED_SCHEMA, winnow_chunk)


def _build_fingerprint_bitmap(test_segments: DataFrame) -> np.ndarray:
    """Set one bit per benchmark fingerprint. False positives only send more rows to the join."""
    bitmap_words = (
        test_segments.groupBy(F.expr(f"pmod(fingerprint >> 6, {_BITMAP_WORDS})"))
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[bitmap_words.column(0).to_numpy()] = bitmap_words.column(1).to_numpy()
    return bitmap


def _explode_windows(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per window, with its ``start``, ``stop`` and ``words``."""
    return (
        segments.withColumn("words", F.split(F.col("words").cast("string"), " "))
        .withColumn("shift", F.expr("explode(sequence(0, size(words) - int(width)))"))
        .withColumn(
            "words", F.expr("array_join(slice(words, shift + 1, int(width)), ' ')")
        )
        .withColumn("start", F.expr("start + shift"))
        .withColumn("stop", F.expr("start + width"))
    )
