"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Computes a rolling hash over word k-grams and keeps the minimum of every ``window`` consecutive
hashes (the rightmost on ties), along with its position. Two texts that share ``window + gram - 1``
consecutive words always share a fingerprint in that span, while matches shorter than ``gram``
words are never detected. Implemented entirely with column expressions, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortmap.llm.frames import bind

# Spark copies an array on every append, so compute the rolling hash in small blocks of windows.
_WINDOWS_PER_BLOCK = 48
# The low bits of each hash are replaced by its position in the block, counted from the right.
_POSITION_BITS = 8
_MAX_POSITION = (1 << _POSITION_BITS) - 1

MAX_WINDOW = _MAX_POSITION + 2 - _WINDOWS_PER_BLOCK


def with_fingerprints(docs: DataFrame, gram: int = 4, window: int = 8) -> DataFrame:
    """Add the :func:`fingerprints` of ``text`` to every row, including duplicates.

    Replaces any existing ``fingerprints`` column and preserves the rest. Empty input stays empty.
    """
    return docs.withColumn("fingerprints", fingerprints(F.col("text"), gram, window))


def fingerprints(text: Column, gram: int = 4, window: int = 8) -> Column:
    """Return an array of (``position``, 56-bit ``hash``) structs, ordered by position.

    ``position`` is the 0-based index of the k-gram's first word. Words are split on ASCII
    whitespace and compared exactly. Null or blank text has no fingerprints; any other text has at
    least one, regardless of length.
    """
    if gram < 1 or not 1 <= window <= MAX_WINDOW:
        raise ValueError(
            f"gram must be positive, and window between 1 and {MAX_WINDOW}"
        )

    def winnow_words(word_hashes: Column) -> Column:
        last_gram = F.greatest(F.size(word_hashes) - gram, F.lit(0))
        last_window = F.greatest(last_gram - (window - 1), F.lit(0))

        def winnow_block(first: Column) -> Column:
            last = F.least(first + (_WINDOWS_PER_BLOCK + window - 2), last_gram)
            return _window_minima(
                _rolling_hashes(word_hashes, first, last, gram), first, window
            )

        starts = F.sequence(F.lit(0), last_window, F.lit(_WINDOWS_PER_BLOCK))
        selected = bind(
            F.flatten(F.transform(starts, winnow_block)), _deduplicate_by_position
        )
        return F.when(F.size(word_hashes) > 0, selected).otherwise(F.array())

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")
    return bind(F.transform(words, lambda word: F.xxhash64(word)), winnow_words)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprint arrays' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _rolling_hashes(
    word_hashes: Column, first: Column, last: Column, gram: int
) -> Column:
    """Compute cyclic polynomial rolling hashes for k-grams ``first`` to ``last``, inclusive."""

    def add_word(acc: Column, i: Column) -> Column:
        return _rotate_left(acc, 1).bitwiseXOR(word_hashes[i])

    def append_next_hash(hashes: Column, prev: Column) -> Column:
        extended = add_word(hashes[prev - first], prev + gram)
        return F.concat(
            hashes, F.array(extended.bitwiseXOR(_rotate_left(word_hashes[prev], gram)))
        )

    seed_indices = F.sequence(first, F.least(first + gram, F.size(word_hashes)) - 1)
    seed = F.array(F.aggregate(seed_indices, F.lit(0).cast("long"), add_word))
    steps = F.when(first < last, F.sequence(first, last - 1)).otherwise(F.array())
    return F.aggregate(steps, seed, append_next_hash)


def _window_minima(hashes: Column, offset: Column, window: int) -> Column:
    """Return the distinct window minima (rightmost on ties) of the block at word ``offset``."""

    def sliding_min(keys: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(keys) - (window - 1), F.lit(1)))
        return F.transform(
            starts, lambda start: F.array_min(F.slice(keys, start, window))
        )

    def unpack_key(key: Column) -> Column:
        position = offset + (_MAX_POSITION - key.bitwiseAND(_MAX_POSITION)).cast("int")
        hash_value = F.shiftrightunsigned(key, _POSITION_BITS)
        return F.struct(position.alias("position"), hash_value.alias("hash"))

    keys = F.transform(
        hashes, lambda hash_value, i: hash_value.bitwiseOR(_MAX_POSITION) - i
    )
    return F.transform(F.array_distinct(bind(keys, sliding_min)), unpack_key)


def _deduplicate_by_position(marks: Column) -> Column:
    """Drop the duplicate fingerprint when two adjacent blocks select the same k-gram."""
    return F.filter(
        marks, lambda mark, i: (i == 0) | (mark.position != marks[i - 1].position)
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits % 64).bitwiseOR(
        F.shiftrightunsigned(value, -bits % 64)
    )
