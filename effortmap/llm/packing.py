"""Best-fit bin packing of token pieces into sequences, planned from a histogram of piece lengths.

The planner runs best-fit decreasing on counts, processing identically filled sequences as a group
(following Krell et al., 2021). Plan size depends on the capacity, not on the number of pieces.
Each piece is then assigned to a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from effortmap.operators.lineage import spill


class SlotRange(NamedTuple):
    """Slots for pieces of a given length with ranks in ``[first_rank, stop_rank)``.

    Starting at ``first_sequence``, each sequence gets ``per_sequence`` pieces at offset ``used``.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    used: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a slot plan equivalent to running best-fit decreasing on individual pieces."""
    plan = []
    # Runs of sequences as (free space, first sequence, sequence count), sorted by free space.
    runs: list[tuple[int, int, int]] = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free, first_seq, run_size = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free // length, count - rank)
            n_seqs = min(run_size, (count - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_seqs * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free,
                )
            )
            rank += n_seqs * per_seq
            insort(runs, (free - per_seq * length, first_seq, n_seqs))
            if n_seqs < run_size:
                insort(runs, (free, first_seq + n_seqs, run_size - n_seqs))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Every row, including duplicates, gets a
    unique slot, and the assignment depends only on the input rows. Rows whose length is null or
    outside ``[1, capacity]`` get nulls. Empty input yields empty output. Existing ``sequence_id``
    and ``offset`` columns are overwritten; other columns pass through. The pieces are materialized
    once and shuffled once.
    """
    pieces = pieces.drop("sequence_id", "offset")
    is_valid_length = F.col("length").between(1, capacity)
    materialized = spill(
        pieces.select(
            F.when(is_valid_length, F.col("length")).otherwise(0).alias("length"),
            F.struct("*").alias("row"),
        )
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    plan = plan_slots(
        {length: count for length, count in histogram.items() if length}, capacity
    )
    slots = _create_integer_df(pieces.sparkSession, plan, SlotRange._fields)
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < stop_rank"
    )
    return (
        _rank_within_length(materialized, histogram)
        .join(
            F.broadcast(slots.withColumnRenamed("length", "slot_length")),
            join_condition,
            "left",
        )
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "used + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its ordered ``ids`` and piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    pieces = F.col("pieces")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each ``length``.

    To avoid skew, a length with n pieces is salted into about sqrt(n) buckets. Each is ranked
    separately and offset by the preceding buckets' counts, so no task sees more than about sqrt(n)
    rows of one length.
    """
    bucket_counts = [(length, math.isqrt(count)) for length, count in histogram.items()]
    bucket_counts_df = _create_integer_df(
        pieces.sparkSession, bucket_counts, ("length", "lots")
    )
    salted = pieces.join(F.broadcast(bucket_counts_df), "length").withColumn(
        "lot", F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("lots"))
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    offsets = (
        salted.groupBy("length", "lot")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "row.doc_id", "row.piece", "tie"
    )
    return (
        salted.join(offsets.hint("shuffle_hash"), ["length", "lot"])
        .withColumn("tie", F.xxhash64(F.col("row").cast("string")))
        .withColumn("rank", F.col("before") + F.row_number().over(bucket_window) - 1)
    )


def _create_integer_df(
    spark: SparkSession, rows: list[tuple], names: tuple[str, ...]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(dict(zip(names, columns))))
