"""Approximate nearest-neighbour search over sets by Jaccard similarity.

The first pass finds an initial match at a fixed cost per set. MinHash LSH banding puts similar sets
in the same bucket, where they are sorted by additional hashes and only neighbours are paired. Each
set keeps its top candidates by estimated similarity. These are expanded to neighbours of neighbours
(NN-Descent; Dong, Charikar and Li, WWW 2011), and the final candidates are scored exactly.

The initial match degrades as the number of sets grows, so a second pass looks for matches that beat
it by a margin. Each set is compared with all members of its buckets, in enough bands to find such a
match, and every pair not pruned by its estimate is scored exactly. Better initial matches make this
pass cheaper.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortmap.operators.dedup import top_n_per_key
from effortmap.operators.joins import join_lookup
from effortmap.operators.lineage import checkpoint, materialize_with_metrics
from effortmap.session import rows_per_task, shuffle_partitions

_NUM_HASHES = 256
_SORT_DEPTH = 5
_SORT_NEIGHBOURS = 2
_CANDIDATES_PER_SET = 8

# The minimum similarity to search for, and the required improvement over the initial match.
_MIN_SIMILARITY_PCT = 30
_MARGIN_PCT = 5
# False-negative rate, applied separately to LSH banding and to sketch-based pruning.
_MISS_PROBABILITY = 0.02

# Performance tuning only. Shuffling one row costs about _PAIRS_PER_ROW sketch comparisons.
_PAIRS_PER_ROW = 50
_TRIAL_BANDS = 8
_TOKENS_PER_CHUNK = 1 << 12

# A sketch keeps four bits of each hash. Each word packs the same bit position from 64 hashes.
_SKETCH_SQL = f"""transform(sequence(0, {_NUM_HASHES // 16 - 1}), word ->
    aggregate(slice(signature, 64 * int(word div 4) + 1, 64), 0L,
              (bits, hash) -> (bits << 1) | getbit(hash, word % 4)))"""
_SKETCH_DISTANCE_SQL = " + ".join(
    "bit_count({})".format(
        " | ".join(f"(sketch[{n}] ^ other[{n}])" for n in range(word, word + 4))
    )
    for word in range(0, _NUM_HASHES // 16, 4)
)


def find_nearest_sets(set_tokens: DataFrame) -> DataFrame:
    """Return an approximate nearest ``match_id`` per ``set_id``, with their exact ``similarity``.

    ``set_tokens`` holds distinct pairs of ``set_id`` and a 64-bit ``token``, and should be
    materialized. If a set's best similarity is at least 0.3, its match is within 0.05 of that with
    at least 96% probability, regardless of the number of sets. Sets with no similar set may be
    omitted.
    """
    sets, metrics = materialize_with_metrics(
        compute_minhash_signatures(set_tokens), largest="coalesce(max(size), 1)"
    )
    chunk_id = F.expr(
        f"pmod(xxhash64(token), {math.ceil(metrics['largest'] / _TOKENS_PER_CHUNK)})"
    )
    token_chunks = checkpoint(
        set_tokens.groupBy("set_id", chunk_id.alias("piece"))
        .agg(F.expr("collect_list(token) AS tokens"))
        .join(sets.select("set_id", "size"), "set_id")
    )
    initial_matches = checkpoint(
        _select_best_matches(_score_pairs(candidates(sets), token_chunks))
    )
    return _select_best_matches(
        initial_matches.unionByName(
            _score_pairs(find_candidate_pairs(sets, initial_matches), token_chunks)
        )
    )


def compute_minhash_signatures(set_tokens: DataFrame) -> DataFrame:
    """Compute each set's ``size``, MinHash ``signature`` and bit-packed ``sketch``."""
    return (
        set_tokens.withColumn("seed", F.expr(f"explode(sequence(1, {_NUM_HASHES}))"))
        .groupBy("set_id", "seed")
        .agg(F.expr("min(xxhash64(seed, token)) AS hash"), F.expr("count(*) AS size"))
        .groupBy("set_id")
        .agg(
            F.expr("max(size) AS size"),
            F.expr("sort_array(collect_list(struct(seed, hash))).hash AS signature"),
        )
        .withColumn("sketch", F.expr(_SKETCH_SQL))
    )


def candidates(sets: DataFrame) -> DataFrame:
    """Return each set's top first-pass candidates as pairs of ``set_id`` and ``match_id``."""
    neighbours = checkpoint(_select_top_candidates(band_neighbours(sets)))
    adjacency_lists = neighbours.groupBy(F.col("set_id").alias("match_id")).agg(
        F.expr("collect_list(match_id) AS further")
    )
    sketches = sets.select("set_id", "sketch")
    expanded_pairs = (
        join_lookup(neighbours, adjacency_lists, ["match_id"])
        .selectExpr("set_id", "explode(array_append(further, match_id)) AS match_id")
        .filter("set_id != match_id")
        .distinct()
        .join(sketches, "set_id")
    )
    return _select_top_candidates(
        join_lookup(expanded_pairs, sketches.toDF("match_id", "other"), ["match_id"])
    )


def band_neighbours(sets: DataFrame) -> DataFrame:
    """Pair sets that sort close together within a two-hash LSH bucket, including both sketches.

    Emits at most ``_SORT_NEIGHBOURS`` pairs per set and band. Buckets too large for one task are
    salted.
    """
    banded = (
        sets.repartition(shuffle_partitions(sets.sparkSession), "set_id")
        .withColumn(
            "band", F.expr(f"explode(sequence(0, {_NUM_HASHES - _SORT_DEPTH}, 2))")
        )
        .selectExpr(
            "set_id",
            "sketch",
            "xxhash64(band, signature[band], signature[band + 1]) AS bucket",
            *(
                f"signature[band + {depth}] AS hash_{depth}"
                for depth in range(2, _SORT_DEPTH)
            ),
            "xxhash64(band, set_id) AS tie",
        )
    )
    num_salts = F.expr(f"ceil(count(*) / {rows_per_task(sets.sparkSession)}) AS parts")
    skewed_buckets = banded.groupBy("bucket").agg(num_salts).filter("parts > 1")
    sort_columns = [name for name in banded.columns if name.startswith("hash_")]
    bucket_window = Window.partitionBy("bucket", "part").orderBy(*sort_columns, "tie")
    match_struct = F.expr("struct(set_id AS match_id, sketch AS other)")
    neighbours = F.array(
        *(
            F.lead(match_struct, offset + 1).over(bucket_window)
            for offset in range(_SORT_NEIGHBOURS)
        )
    )
    return (
        join_lookup(banded, skewed_buckets, ["bucket"], "left")
        .withColumn("part", F.expr("pmod(tie, coalesce(parts, 1))"))
        .withColumn("beside", neighbours)
        .selectExpr("set_id", "sketch", "inline(array_compact(beside))")
    )


def find_candidate_pairs(sets: DataFrame, initial_matches: DataFrame) -> DataFrame:
    """Find pairs of ``set_id`` and ``match_id`` that may beat the initial match by the margin."""
    threshold_sql = (
        f"int(greatest({_MIN_SIMILARITY_PCT}, floor(100 * similarity) + {_MARGIN_PCT}))"
    )
    sets = checkpoint(
        sets.join(initial_matches, "set_id", "left")
        .selectExpr(
            "set_id", "signature", "sketch", f"least({threshold_sql}, 101) AS bar"
        )
        .repartition(shuffle_partitions(sets.sparkSession), "set_id")
    )
    depth = _choose_band_depth(sets)
    thresholds = range(_MIN_SIMILARITY_PCT, 101)
    threshold_index = F.col("bar") - _MIN_SIMILARITY_PCT
    query_sets = (
        sets.filter("bar <= 100")
        .withColumn(
            "allowed",
            F.lit([_max_sketch_distance(pct) for pct in thresholds])[threshold_index],
        )
        .withColumn(
            "bands",
            F.lit([_bands_needed(depth, pct) for pct in thresholds])[threshold_index],
        )
    )
    [max_bands] = query_sets.selectExpr("coalesce(max(bands), 1)").first()
    bucket = f"{_bucket_sql(depth)} AS bucket"
    probes = _explode_bands(query_sets, "bands").selectExpr(
        "set_id", "sketch", "allowed", bucket
    )
    lsh_index = _explode_bands(sets, max_bands).selectExpr(
        "set_id AS match_id", "sketch AS other", bucket
    )
    return (
        join_lookup(probes, lsh_index, ["bucket"])
        .filter(f"set_id != match_id AND {_SKETCH_DISTANCE_SQL} <= allowed")
        .select("set_id", "match_id")
        .distinct()
    )


def _choose_band_depth(sets: DataFrame) -> int:
    """Choose the number of hashes per band with the lowest estimated cost.

    More hashes give smaller buckets but require more bands. Bucket sizes are estimated from a few
    trial bands. Depth 0 uses a single bucket, which suits small inputs.
    """
    num_sets, max_depth = sets.count(), 0
    while _bands_needed(max_depth + 1, _MIN_SIMILARITY_PCT) * _PAIRS_PER_ROW < num_sets:
        max_depth += 1
    if not max_depth:
        return 0
    buckets_sql = ", ".join(map(_bucket_sql, range(max_depth + 1)))
    trial_costs = (
        _explode_bands(sets, _TRIAL_BANDS)
        .selectExpr("bar", f"posexplode(array({buckets_sql})) AS (depth, bucket)")
        .groupBy("depth", "bucket", "bar")
        .count()
        .withColumn("size", F.expr("sum(count) OVER (PARTITION BY depth, bucket)"))
        .filter("bar <= 100")
        .groupBy("depth", "bar")
        .agg(F.expr(f"sum(count * (size + {_PAIRS_PER_ROW})) / {_TRIAL_BANDS}"))
    )
    probe_costs, index_costs = Counter(), Counter()
    for depth, threshold_pct, cost_per_band in trial_costs.collect():
        num_bands = _bands_needed(depth, threshold_pct)
        probe_costs[depth] += num_bands * cost_per_band
        index_costs[depth] = max(
            index_costs[depth], num_bands * num_sets * _PAIRS_PER_ROW
        )
    return min(sorted(probe_costs), key=(probe_costs + index_costs).get, default=0)


def _explode_bands(sets: DataFrame, num_bands: int | str) -> DataFrame:
    return sets.withColumn("band", F.expr(f"explode(sequence(1, {num_bands}))"))


def _bucket_sql(depth: int) -> str:
    """Build the bucket key SQL. Hashes are sampled pseudorandomly to allow any number of bands."""
    sampled_hashes = (
        f"signature[int(pmod(xxhash64(band, {n}), {_NUM_HASHES}))]"
        for n in range(depth)
    )
    return f"xxhash64({', '.join(['band', *sampled_hashes])})"


def _bands_needed(depth: int, threshold_pct: int) -> int:
    """Return the fewest bands for sets at the similarity threshold to likely share a bucket."""
    match_pmf = _binomial_pmf(threshold_pct / 100)
    band_miss_probs = 1 - np.linspace(0, 1, _NUM_HASHES + 1) ** depth
    return bisect_left(
        range(1 << 31),
        True,
        key=lambda num_bands: match_pmf @ band_miss_probs**num_bands
        <= _MISS_PROBABILITY,
    )


def _max_sketch_distance(threshold_pct: int) -> int:
    """Return how many hashes may differ at the threshold, allowing for four-bit collisions."""
    distance_pmf = _binomial_pmf((1 - threshold_pct / 100) * 15 / 16)
    return int(np.searchsorted(np.cumsum(distance_pmf), 1 - _MISS_PROBABILITY))


def _binomial_pmf(probability: float) -> np.ndarray:
    """Return the binomial probability of each success count over ``_NUM_HASHES`` trials."""
    successes = np.arange(_NUM_HASHES + 1)
    coefficients = np.cumprod([1, *((_NUM_HASHES - successes[:-1]) / successes[1:])])
    return (
        coefficients
        * probability**successes
        * (1 - probability) ** (_NUM_HASHES - successes)
    )


def _score_pairs(pairs: DataFrame, token_chunks: DataFrame) -> DataFrame:
    """Compute exact Jaccard ``similarity`` for pairs that share a token, intersecting by chunk."""
    pairs = pairs.repartition(
        shuffle_partitions(pairs.sparkSession), "set_id", "match_id"
    )
    match_chunks = token_chunks.selectExpr(
        "set_id AS match_id", "piece", "tokens AS other", "size AS match_size"
    )
    return (
        join_lookup(
            join_lookup(pairs, token_chunks, ["set_id"]),
            match_chunks,
            ["match_id", "piece"],
        )
        .groupBy("set_id", "match_id", "size", "match_size")
        .agg(F.expr("sum(size(array_intersect(tokens, other))) AS shared"))
        .filter("shared > 0")
        .selectExpr(
            "set_id", "match_id", "shared / (size + match_size - shared) AS similarity"
        )
    )


def _select_best_matches(scored_pairs: DataFrame) -> DataFrame:
    return scored_pairs.groupBy("set_id").agg(
        F.expr("min_by(match_id, struct(-similarity, match_id)) AS match_id"),
        F.expr("max(similarity) AS similarity"),
    )


def _select_top_candidates(pairs: DataFrame) -> DataFrame:
    """Symmetrize the pairs and keep each set's closest candidates by sketch distance."""
    symmetric_pairs = pairs.selectExpr(
        "set_id", "match_id", f"{_SKETCH_DISTANCE_SQL} AS differing"
    ).selectExpr(
        "stack(2, set_id, match_id, match_id, set_id) AS (set_id, match_id)",
        "differing",
    )
    order_by = ["differing", "xxhash64(set_id, match_id)"]
    return top_n_per_key(
        symmetric_pairs.distinct(), ["set_id"], order_by, _CANDIDATES_PER_SET
    ).drop("differing")
