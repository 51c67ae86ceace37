"""Remove repeated substrings from a corpus with suffix arrays (following Lee et al., ACL 2022).

A single suffix array would need the whole corpus on one machine. Instead, suffixes are partitioned
into many small arrays, so that those sharing a ``min_bytes`` prefix are always co-located:

1. Each ``min_bytes`` window is keyed by its anchor, the minimum hash of its shorter substrings.
   Adjacent windows with the same anchor form a segment.
2. A segment whose anchor occurs only once contains no repeats and is pruned. Identical segments
   are deduplicated and counted, so extra copies add nothing to the cost of sorting.
3. Segments with the same anchor are suffix-sorted together. Consecutive suffixes with a long enough
   common prefix represent one substring, and their counts sum to its frequency in the corpus.
4. A skewed anchor, with too many segments for one array, is repartitioned using longer anchors. In
   the limit the anchor is the whole window, whose segments are identical, so no repeat is missed.

Passages of ``min_words`` words are found the same way, using runs (words and the whitespace between
them) as symbols instead of bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from effortmap.llm.frames import (
    bind,
    merge_spans,
    row_key,
    text_bytes,
    unique_column_name,
    with_text_results,
)
from effortmap.llm.suffix_array import compute_lcp_array, build_suffix_array
from effortmap.llm.windows import (
    FingerprintSegments,
    group_by_text,
    text_index_per_symbol,
    window_start_mask,
    text_index_at,
    winnow,
)
from effortmap.llm.words import binary_array
from effortmap.operators.joins import salted_join
from effortmap.operators.lineage import materialize_with_metrics, spill
from effortmap.session import eager_shuffle_cleanup
from effortmap.sources.scratch import WorkingCopy

_BYTES_PER_ARRAY = 1 << 16
_IS_SPACE = np.array([bytes([value]).isspace() for value in range(256)])
_SEGMENT_SCHEMA = (
    "struct<start int, size int, anchor long, is_tied boolean, content binary>"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    anchor_segments: int = 512,
    min_words: int | None = None,
) -> DataFrame:
    """Remove repeated substrings, adding ``removed`` spans, ``kept`` bytes and ``kept_text``.

    A byte is removed if it falls in a ``min_bytes`` substring that also starts at another position
    in the input, including same-document and overlapping matches. All occurrences are removed, so
    duplicate rows lose their entire text. Matches never cross document boundaries. Spans are
    maximal and use zero-based UTF-8 byte offsets. ``kept_text`` also drops any character that a
    span partially covers. A null text yields no kept bytes and stays null. Ids may be null or
    duplicated, and empty input yields empty output. The three output columns are overwritten if
    present; other columns pass through.

    If ``min_words`` is set, repeated passages of that many whole words are also removed, regardless
    of byte length. Words are delimited by ASCII whitespace, and passages must match byte for byte.

    ``anchor_segments`` limits the segments per anchor in a suffix array and affects only the
    execution plan.
    """
    if min_bytes < 1 or anchor_segments < 1:
        raise ValueError("min_bytes and anchor_segments must be positive")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")
    initial_count = F.lit(1).alias("copies")
    texts = docs.select(
        row_key(docs).alias("key"), text_bytes().alias("text"), initial_count
    )

    def find_spans(width: int, in_runs: bool) -> DataFrame:
        with eager_shuffle_cleanup(docs.sparkSession):
            return _find_repeated_spans(
                texts, width, max(width // 4, 1), anchor_segments, in_runs
            )

    repeated_spans = find_spans(min_bytes, in_runs=False)
    if min_words is not None:
        repeated_spans = repeated_spans.union(
            find_spans(2 * min_words - 1, in_runs=True)
        )
    join_key = unique_column_name(docs, "key")
    merged_spans = merge_spans(repeated_spans).toDF(join_key, "removed")
    removed = F.col("removed")
    kept_text = bind(
        text_bytes(),
        lambda data: _remove_spans(data, _expand_to_utf8_boundaries(data, removed)),
    )
    return (
        docs.drop("removed")
        .withColumn(join_key, row_key(docs))
        .join(merged_spans.hint("shuffle_hash"), join_key, "left")
        .drop(join_key)
        .withColumn("removed", F.coalesce(removed, F.array()))
        .withColumn(
            "kept",
            bind(text_bytes(), lambda data: _remove_spans(data, removed)).cast(
                "binary"
            ),
        )
        .withColumn("kept_text", F.when(F.col("text").isNotNull(), kept_text))
    )


def _find_repeated_spans(
    texts: DataFrame, width: int, gram: int, anchor_segments: int, in_runs: bool
) -> DataFrame:
    """Return repeated byte spans as ``(key, start, stop)``, weighting each text by ``copies``."""
    with WorkingCopy(_extract_segments(texts, width, gram, in_runs)) as segments:
        is_repeated = F.expr("sum(copies) > 1 OR any(is_tied) AS recurs")
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(is_repeated)
            .filter("recurs")
            .select("anchor")
        )
        working_copy = WorkingCopy(
            salted_join(segments.drop("is_tied"), repeated_anchors, ["anchor"])
        )

    with working_copy as candidates:
        distinct_segments = spill(
            candidates.groupBy("anchor", "content").agg(
                F.sum("copies").alias("copies"),
                F.min(F.struct("key", "start", "size")).alias("at"),
            )
        )
        skewed_anchors, metrics = materialize_with_metrics(
            distinct_segments.groupBy("anchor")
            .agg((F.count("*") > anchor_segments).alias("crowded"))
            .filter(F.col("crowded") & F.lit(gram < width)),
            spill,
            anchors="count(*)",
        )
        flagged_segments = salted_join(
            distinct_segments, skewed_anchors, ["anchor"], "left"
        )
        with WorkingCopy(_with_segment_text(flagged_segments, texts)) as segment_texts:
            spans = _find_repeats_by_anchor(
                segment_texts.filter("crowded IS NULL"), width, in_runs
            )
            if metrics["anchors"]:
                skewed_texts = segment_texts.filter("crowded").selectExpr(
                    "content AS key", "text", "copies"
                )
                next_gram = width - (width - gram) // 4
                spans = spans.union(
                    _find_repeated_spans(
                        skewed_texts, width, next_gram, anchor_segments, in_runs
                    )
                )
            matches = salted_join(
                candidates, spans.toDF("content", "first", "last"), ["content"]
            )
            return spill(
                matches.selectExpr(
                    "key", "start + first AS start", "start + last AS stop"
                )
            )


def _split_runs(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the word and whitespace runs of all texts and their byte offsets, including the end."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = np.diff(_IS_SPACE[data])
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return binary_array(data, offsets).dictionary_encode(), offsets


def _winnow_runs(
    data: np.ndarray, bounds: np.ndarray, width: int, gram: int
) -> FingerprintSegments:
    """Apply winnowing to windows of ``width`` runs and return segments with byte offsets."""
    runs, offsets = _split_runs(data, bounds)
    vocabulary = runs.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        runs.indices.to_numpy()
    ]
    segments = winnow(hashes, np.searchsorted(offsets, bounds), width, gram)
    return segments._replace(start=offsets[segments.start], stop=offsets[segments.stop])


def _extract_segments(
    texts: DataFrame, width: int, gram: int, in_runs: bool
) -> DataFrame:
    """Split each text into segments, with a 128-bit hash of each segment's bytes as ``content``."""
    winnow_fn = _winnow_runs if in_runs else winnow

    def segment_batch(batch: list[bytes]) -> list[pa.Array]:
        data = b"".join(batch)
        bounds = np.cumsum([0, *map(len, batch)])
        start, stop, anchor, is_tied = winnow_fn(
            np.frombuffer(data, np.uint8), bounds, width, gram
        )
        digests = [
            xxh3_128_digest(data[lo:hi])
            for lo, hi in zip(start.tolist(), stop.tolist())
        ]
        content = pa.array(digests, pa.binary())
        fields = {
            "size": stop - start,
            "anchor": anchor,
            "is_tied": is_tied,
            "content": content,
        }
        return [group_by_text(bounds, start, **fields)]

    segmented = with_text_results(
        texts, f"segments array<{_SEGMENT_SCHEMA}>", segment_batch
    )
    return segmented.select("key", "copies", F.inline("segments"))


def _with_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each segment's location ``at`` with its ``text``, joining each source text once."""
    passthrough_cols = [name for name in segments.columns if name != "at"]
    segments_by_source = segments.groupBy("at.key").agg(
        F.collect_list(F.struct("at.start", "at.size", *passthrough_cols)).alias(
            "wanted"
        )
    )

    def slice_segments(data: Column) -> Column:
        def with_text(segment: Column) -> Column:
            text = F.substring(data, segment["start"] + 1, segment["size"]).alias(
                "text"
            )
            return F.struct(
                *(segment[name].alias(name) for name in passthrough_cols), text
            )

        return F.transform("wanted", with_text)

    distinct_texts = texts.select("key", "text").dropDuplicates(["key"])
    sources = distinct_texts.join(segments_by_source.hint("shuffle_hash"), "key")
    return sources.select(F.inline(bind(F.col("text"), slice_segments)))


def _find_repeats_by_anchor(
    segments: DataFrame, width: int, in_runs: bool
) -> DataFrame:
    """Return repeated byte spans as ``(content, start, stop)``, processing anchors in batches."""
    find_repeats = _find_repeated_runs if in_runs else _find_repeated_bytes

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes, last_anchor = [], 0, None
        for batch in batches:
            for anchor, content_hash, copies, text in zip(*batch.to_pydict().values()):
                if buffered_bytes >= _BYTES_PER_ARRAY and anchor != last_anchor:
                    yield _find_repeats_in_segments(*zip(*rows), width, find_repeats)
                    rows, buffered_bytes = [], 0
                rows.append((content_hash, copies, text))
                buffered_bytes = buffered_bytes + len(text)
                last_anchor = anchor
        if rows:
            yield _find_repeats_in_segments(*zip(*rows), width, find_repeats)

    return (
        segments.select("anchor", "content", "copies", "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, "content binary, start long, stop long")
    )


def _find_repeated_bytes(
    data: np.ndarray, bounds: np.ndarray, copies: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return _find_repeated_symbols(
        data, bounds, copies[text_index_per_symbol(bounds)], width
    )


def _find_repeated_runs(
    data: np.ndarray, bounds: np.ndarray, copies: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of repeated windows of runs that start with a word."""
    runs, offsets = _split_runs(data, bounds)
    symbols = runs.indices.to_numpy().astype(np.min_scalar_type(len(runs.dictionary)))
    run_bounds = np.searchsorted(offsets, bounds)
    weight = copies[text_index_per_symbol(run_bounds)] * ~_IS_SPACE[data[offsets[:-1]]]
    start, stop = _find_repeated_symbols(symbols, run_bounds, weight, width)
    return offsets[start], offsets[stop]


def _find_repeated_symbols(
    symbols: np.ndarray, bounds: np.ndarray, weight: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of windows whose total ``weight`` exceeds 1, using one suffix array.

    Suffixes that start mid-symbol or too close to the end of their segment are ignored.
    """
    data = symbols.view(np.uint8)
    depth = width * symbols.itemsize
    weight = weight * window_start_mask(bounds, width)
    suffix_array = build_suffix_array(data, depth)
    substring_ids = np.empty(len(data), np.intp)
    substring_ids[suffix_array] = np.cumsum(
        compute_lcp_array(data, suffix_array, depth) < depth
    )
    substring_ids = substring_ids[:: symbols.itemsize]
    is_repeated = (np.bincount(substring_ids, weight)[substring_ids] > 1) & (weight > 0)

    boundaries = np.union1d(bounds, np.flatnonzero(np.diff(is_repeated)) + 1)
    is_repeated_range = is_repeated[boundaries[:-1]]
    return (
        boundaries[:-1][is_repeated_range],
        boundaries[1:][is_repeated_range] + width - 1,
    )


def _find_repeats_in_segments(
    content_hashes: tuple[bytes, ...],
    copies: tuple[int, ...],
    texts: tuple[bytes, ...],
    width: int,
    find_repeats: Callable,
) -> pa.RecordBatch:
    """Run ``find_repeats`` on a batch of segments and return segment-relative spans."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    start, stop = find_repeats(data, bounds, np.array(copies), width)
    segment_indices = text_index_at(bounds, start)
    return pa.record_batch(
        {
            "content": pa.array(content_hashes).take(segment_indices),
            "start": start - bounds[segment_indices],
            "stop": stop - bounds[segment_indices],
        }
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans as a string, without UTF-8 validation."""

    def slice_between_spans(removed: Column) -> Column:
        starts = F.array_prepend(removed["stop"].cast("array<int>"), 0)
        stops = F.array_append(removed["start"].cast("array<int>"), F.length(data))
        slices = F.zip_with(
            starts, stops, lambda lo, hi: F.substring(data, lo + 1, hi - lo)
        )
        return slices.cast("array<string>")

    return F.array_join(bind(spans, slice_between_spans), "")


def _expand_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span to the nearest UTF-8 character boundaries."""

    def align_offset(offset: Column, direction: int) -> Column:
        def step(pos: Column, _: Column) -> Column:
            is_continuation = F.substring(data, pos + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            return F.when(is_continuation & (pos > 0), pos + direction).otherwise(pos)

        return F.aggregate(F.array_repeat(F.lit(0), 3), offset.cast("int"), step)

    return F.transform(
        spans,
        lambda span: F.struct(
            align_offset(span["start"], -1).alias("start"),
            align_offset(span["stop"], 1).alias("stop"),
        ),
    )
