"""SimHash near-duplicate detection, using pigeonhole blocking to find candidate pairs.

Two fingerprints within Hamming distance ``d`` differ in at most ``d`` bit blocks, so they share a
bucket keyed by some combination of blocks (Manku, Jain and Das Sarma, WWW 2007). Fingerprints are
deduplicated first. Oversized buckets are split the same way on their remaining bits, so every match
is found while pairwise comparisons are limited to buckets of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from effortmap.llm.frames import row_key, unique_column_name, with_text_results
from effortmap.llm.windows import text_index_per_symbol, window_start_mask
from effortmap.llm.words import NON_WHITESPACE_TABLE, split_words
from effortmap.operators.components import connected_components
from effortmap.operators.joins import salted_join
from effortmap.operators.lineage import materialize_with_metrics, spill

_SEED = 42
_BLOCKS_IN_KEY = 3


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit ``fingerprint`` of the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    is treated as a single shingle. Null and blank texts have fingerprint 0.
    """
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1

    def compute_fingerprints(texts: list[bytes]) -> list[np.ndarray]:
        words = split_words(texts, NON_WHITESPACE_TABLE)
        is_start = window_start_mask(words.bounds, shingle_words)
        is_start[words.bounds[:-1][words.counts() > 0]] = True
        starts = np.flatnonzero(is_start)
        text_idx = text_index_per_symbol(words.bounds)[is_start]
        shingles = words.phrases(
            starts, np.minimum(starts + shingle_words, words.bounds[text_idx + 1])
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
        )
        byte_counts = (
            np.bincount(text_idx * 256 + column, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            for column in hashes.view(np.uint8).reshape(-1, 8).T
        )
        bit_counts = np.hstack([counts @ byte_to_bits for counts in byte_counts])
        majority_bits = (
            2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
        )
        return [np.packbits(majority_bits, bitorder="little").view("<i8")]

    return with_text_results(docs, "fingerprint long", compute_fingerprints)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``, so
    blank texts form one group. A group with only null ids gets a null id. Duplicate rows are
    preserved, empty input yields empty output, and other columns are ignored. ``bucket_size``
    affects only the execution plan.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    representatives = _find_group_representatives(
        fingerprints, max_distance, bucket_size
    )
    return salted_join(fingerprints, representatives, ["fingerprint"]).selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, by minimum id with nulls last.

    Ties on id are broken by a hash of the text, then by the remaining columns regardless of their
    names. Null and blank texts form one group. Empty input yields empty output.
    """
    join_key = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    representatives = _find_group_representatives(
        _materialize_fingerprints(docs, shingle_words), max_distance, bucket_size
    )
    tiebreaker = F.to_json(F.struct(docs.colRegex("`(?!text$).*`")))
    # A semi join would be pushed below the window, shuffling the texts once for each operator.
    return (
        docs.withColumn(join_key, row_key(docs))
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(join_key).orderBy(tiebreaker)),
        )
        .filter(F.col(rank_col) == 1)
        .join(
            representatives.select(F.col("leader").alias(join_key)).distinct(), join_key
        )
        .drop(join_key, rank_col)
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct near-duplicate ``fingerprint`` values.

    The edges yield the same connected components as all pairs within ``max_distance`` bits.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of bucket_size"
        )
    blocks = _split_bits(0, max_distance + _BLOCKS_IN_KEY)
    masks = [sum(key_blocks) for key_blocks in combinations(blocks, _BLOCKS_IN_KEY)]
    masked = fingerprints.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    )
    bucket_dfs = []
    while True:
        keyed = masked.selectExpr("mask", "fingerprint & mask AS shared", "fingerprint")
        sizes, metrics = materialize_with_metrics(
            keyed.groupBy("mask", "shared").count().filter("count > 1"),
            spill,
            crowded=f"collect_set(IF(count > {bucket_size}, mask, NULL))",
        )
        members = spill(salted_join(keyed, sizes, ["mask", "shared"]))
        within_limit = F.col("count") <= bucket_size
        bucket_dfs.append(
            members.filter(within_limit)
            .groupBy("mask", "shared")
            .agg(F.collect_list("fingerprint"))
        )
        if not metrics["crowded"]:
            break
        mask_pairs = [
            (mask, mask | block)
            for mask in metrics["crowded"]
            for block in _split_bits(mask, max_distance + 1)
        ]
        child_masks = fingerprints.sparkSession.createDataFrame(
            pa.table([*zip(*mask_pairs)], ["parent", "mask"])
        )
        oversized = members.filter(~within_limit).selectExpr(
            "fingerprint", "mask AS parent"
        )
        masked = (
            oversized.join(F.broadcast(child_masks), "parent").drop("parent").distinct()
        )
    buckets = reduce(DataFrame.union, bucket_dfs).drop("mask", "shared")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(batch.column(0), max_distance) for batch in batches
        )

    return buckets.mapInArrow(verify_candidates, "a long, b long")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed = docs.select(row_key(docs).alias("key"), "text")
    return spill(with_simhash(keyed, shingle_words).drop("text"))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``leader``, the key of its group's first document."""
    nulls_last = F.struct(F.isnull("key.doc_id"), "key")
    vertices = spill(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    components = connected_components(
        find_hamming_edges(vertices, max_distance, bucket_size)
    )
    members = spill(
        vertices.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        ).withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = members.groupBy("component").agg(
        F.min("first")["key"].alias("leader")
    )
    return salted_join(members, representatives, ["component"]).select(
        "fingerprint", "leader"
    )


def _split_bits(mask: int, n_blocks: int) -> list[int]:
    """Split the bits not in ``mask`` into ``n_blocks`` signed 64-bit masks of nearly equal size."""
    bits = np.int64(1) << np.arange(64)
    return [
        int(block.sum()) for block in np.array_split(bits[bits & mask == 0], n_blocks)
    ]


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Check Hamming distances within buckets, and emit at most one edge per member."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    root = np.arange(len(fingerprints))
    remaining_in_bucket = np.repeat(np.cumsum(sizes), sizes) - root - 1
    active = root.copy()
    for offset in range(1, sizes.max(initial=0)):
        active = active[remaining_in_bucket[active] >= offset]
        diff_bits = (fingerprints[active] ^ fingerprints[active + offset]).view(
            np.uint64
        )
        a = active[np.bitwise_count(diff_bits) <= max_distance]
        b = a + offset
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
    has_edge = fingerprints != fingerprints[root]
    return pa.record_batch(
        {"a": fingerprints[root][has_edge], "b": fingerprints[has_edge]}
    )
