"""Joins that broadcast a lookup only if its measured size is small, and salt hot keys otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortmap.operators.lineage import checkpoint, materialize_with_metrics
from effortmap.session import broadcast_bytes, rows_per_task

_MAX_HOT_KEYS = 1000
_SAMPLES_PER_TASK = 100
_ROW_OVERHEAD_BYTES = 32


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup with few rows per key. ``how`` is inner, left, semi or anti.

    The lookup is materialized once and its size measured. A small lookup is broadcast to avoid
    shuffling ``df``. A large one falls back to a shuffle join with hot keys salted.
    """
    lookup, metrics = materialize_with_metrics(
        lookup, total=_total_bytes_sql(*lookup.columns)
    )
    if metrics["total"] <= broadcast_bytes(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, list(keys), how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the rows whose key may be in ``keys_df``, ahead of an exact-match shuffle.

    The keys are broadcast as a Bloom filter in which each key sets three bits of one 64-bit word.
    The number of words is capped by the broadcast threshold. More keys per word mean more false
    positives, which cost time but do not change the final result.
    """
    hash_cols, bloom = _build_bloom_filter(keys_df, keys)
    probed = df.withColumns(hash_cols).join(F.broadcast(bloom), "_word")
    return probed.filter("_set & _bits = _bits").select(*df.columns)


class BloomFilterSplitter:
    """Splits off rows whose key is definitely not in ``keys_df``, so they can skip a shuffle."""

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        self._place, bloom = _build_bloom_filter(keys_df, keys)
        self._bloom = F.broadcast(checkpoint(bloom))

    def of(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches, as in :func:`prefilter_by_keys`, and non-matches.

        Rows with the same key always go to the same output.
        """
        probed = df.withColumns(self._place).join(self._bloom, "_word", "left")
        may_match = F.expr("(_set & _bits) <=> _bits")
        candidates, unmatched = (
            probed.filter(cond).select(*df.columns) for cond in (may_match, ~may_match)
        )
        return candidates, unmatched


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[str]
) -> tuple[dict[str, Column], DataFrame]:
    """Return a key's ``_word`` and ``_bits`` expressions, and the ``_set`` bitmask of each word."""
    num_words = max(
        broadcast_bytes(keys_df.sparkSession) // (_ROW_OVERHEAD_BYTES + 16), 1
    )
    key_hash = f"xxhash64({', '.join(keys)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    hash_cols = {
        "_word": F.expr(f"pmod({key_hash} >> 18, {num_words})"),
        "_bits": F.expr(bitmask),
    }
    return hash_cols, keys_df.withColumns(hash_cols).groupBy("_word").agg(
        F.expr("bit_or(_bits) AS _set")
    )


def _total_bytes_sql(*columns: str) -> str:
    """Return a SQL aggregate that estimates the size in bytes of ``columns`` in a hash table."""
    size_exprs = (
        f"8 + coalesce(octet_length(CAST({name} AS STRING)), 0)" for name in columns
    )
    return f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(size_exprs)}), 0)"


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join with the hottest keys salted across tasks and their lookup rows replicated per salt.

    Hot keys are detected by sampling, which does not affect the result. Only the list of hot keys
    is broadcast, and any key cut off by its size limit has under 0.1% of the rows. The salt comes
    from the input partition ID rather than the row's values, so exact duplicates are spread too.
    """
    max_task_rows = rows_per_task(df.sparkSession)
    samples_per_task = min(_SAMPLES_PER_TASK, max_task_rows)
    hot_keys = checkpoint(
        df.select(*keys)
        .sample(samples_per_task / max_task_rows, seed=0)
        .groupBy(*keys)
        .agg(F.expr(f"ceil(count(*) / {samples_per_task}) AS _splits"))
        .filter("_splits > 1")
        .orderBy(F.desc("_splits"))
        .limit(_MAX_HOT_KEYS)
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        with_splits = input_df.join(F.broadcast(hot_keys), keys, "left")
        return with_splits.withColumn("_salt", F.expr(salt_expr)).drop("_splits")

    salted = add_salt(df, "spark_partition_id() % coalesce(_splits, 1)")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_splits, 1) - 1))"
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
