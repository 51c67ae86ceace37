"""A hashed maximum-entropy model for next-symbol prediction, with a class-factored softmax.

Symbols are grouped into a tree of classes with branching factor ``width``, as deep as the
vocabulary requires. The model predicts each branch from the root class down to the symbol, which
takes a few softmaxes over ``width`` outputs instead of one over all symbols (Goodman, ICASSP 2001).
Each context feature hashes to one row of a weight table (Mikolov et al., ASRU 2011), whose size
grows with the corpus. With all weights zero, the model reduces to the unigram model.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.llm.frames import chunks
from effortmap.llm.sharing import LazyElementwiseArray, MemoryMappedValue, share
from effortmap.llm.windows import mix64
from effortmap.session import eager_shuffle_cleanup
from effortmap.sources.scratch import WorkingCopy, ScratchFolder

SYMBOL = np.dtype("<u4")
SYMBOL_CHUNK_BYTES = 1 << 19

_TEXT_START = 1 << 32
_CONTEXTS_PER_BATCH = 1 << 9
_KEYS_PER_HASH = 1 << 14
_SYMBOLS_PER_TASK = 3_000_000
_WEIGHTS_PER_SYMBOL = 8
_SYMBOLS_PER_SUM = 1 << 22
_LARGE_COUNT_THRESHOLD = 1 << 12
_ROWS_PER_ROOT = 16
_ROWS_PER_BLOCK = 256
_BYTES_PER_PART = 128 << 20
_BYTES_PER_TOTAL = 16 << 20
_MAX_LOGIT = 60
_SCATTER_SLOTS = 1 << 16
_ALIGNMENT = 256
_OBSERVED, _EXPECTED = _KINDS = ("observed", "expected")
_RELATIVE_WORK = {_EXPECTED: 1, _OBSERVED: 1 / 4}
_BLOCK_SCHEMA = "first_row long, rows binary, observed binary, expected binary"


class MaxEntSettings(NamedTuple):
    """Model and training hyperparameters.

    Each feature is a tuple of lookback distances: ``(1, 2)`` is the trigram, and ``(2,)`` is a
    skip-gram. Texts are partitioned across ``steps`` gradient updates, so training is a single
    epoch. ``damping`` is the count below which a weight's update is strongly shrunk. ``table_rows``
    is the minimum size of the weight table.
    """

    width: int = 64
    table_rows: int = 1 << 14
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    steps: int = 6
    damping: float = 5.0


class _SoftmaxExamples(NamedTuple):
    """Softmax examples, each with a symbol position (``at``), a class and a target ``output``.

    ``keys`` has one row per feature, combining that context feature's hash with the class.
    """

    at: np.ndarray
    keys: np.ndarray
    classes: np.ndarray
    output: np.ndarray


class MaxEnt(NamedTuple):
    """The hashed ``weights`` and per-class unigram ``priors``, with the root class last.

    ``places`` holds the flat index into ``priors`` of every symbol, followed by every non-root
    class. The two boolean flags are only optimizations, and are set by :meth:`for_tasks`.
    """

    settings: MaxEntSettings
    priors: np.ndarray
    weights: np.ndarray
    places: np.ndarray
    exponentiated: bool = False
    is_unigram: bool = False

    def for_tasks(self) -> MaxEnt:
        """Return a copy for tasks, with weights exponentiated once rather than in every softmax."""
        exp_weights = LazyElementwiseArray(np.exp, self.weights)
        is_unigram = not self.weights.any()
        return self._replace(
            weights=exp_weights, exponentiated=True, is_unigram=is_unigram
        )

    def log10_gains(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each symbol's log10 ratio of conditional probability to unigram probability."""
        positions, keys, classes, targets = self._choices(symbols, bounds)
        offsets = np.arange(_CONTEXTS_PER_BATCH) * self.settings.width
        target_odds, norms = np.empty((2, len(positions)))
        buffer, scratch = self._scratch()
        for batch, rows in _iter_context_batches(self._rows(keys)):
            odds = self._odds(rows, buffer, scratch)
            target_odds[batch] = odds.take(offsets[: len(odds)] + targets[batch])
            norms[batch] = np.einsum(
                "co,co->c", odds, _gather_rows(self.priors, classes[batch], scratch)
            )
        return np.bincount(
            positions, np.log(target_odds / norms), len(symbols)
        ) / math.log(10)

    def add_counts(
        self,
        counts: np.ndarray,
        symbols: np.ndarray,
        bounds: np.ndarray,
        first_row: int = 0,
        kinds: tuple[str, ...] = _KINDS,
    ) -> None:
        """Accumulate each weight's observed and expected counts, whose difference is its gradient.

        ``counts`` may hold only one of those ``kinds``, and may cover only the shard of the table
        that starts at ``first_row``.
        """
        choices = self._choices(symbols, bounds)
        for kind, table in zip(kinds, counts, strict=True):
            add_fn = self._add_observed if kind == _OBSERVED else self._add_expected
            add_fn(table, choices, first_row)

    def _add_observed(
        self, table: np.ndarray, choices: _SoftmaxExamples, first_row: int
    ) -> None:
        for keys in choices.keys:
            flat_idx = (
                self._rows(keys) - first_row
            ) * self.settings.width + choices.output
            if len(table) < len(self.weights):
                flat_idx = flat_idx[_in_bounds(flat_idx, table.size)]
            np.add.at(table.reshape(-1), flat_idx, table.dtype.type(1))

    def _add_expected(
        self, table: np.ndarray, choices: _SoftmaxExamples, first_row: int
    ) -> None:
        """Add expected counts, deduplicating contexts and skipping any with no row in ``table``."""
        unique_idx, freqs = _count_hash_runs(
            reduce(lambda acc, key: mix64(acc) + key, choices.keys)
        )
        row_ids = self._rows(choices.keys.take(unique_idx, axis=1))
        classes = choices.classes.take(unique_idx)
        if is_shard := len(table) < len(self.weights):
            idx = np.flatnonzero(
                _in_bounds(row_ids - first_row, len(table)).any(axis=0)
            )
            row_ids = row_ids.take(idx, axis=1)
            classes = classes.take(idx)
            freqs = freqs.take(idx)
        slot_owners = np.empty(
            _SCATTER_SLOTS, np.min_scalar_type(len(row_ids) * _CONTEXTS_PER_BATCH)
        )
        buffer, scratch = self._scratch()
        for batch, rows in _iter_context_batches(row_ids):
            factors = (
                freqs[batch, None]
                if self.is_unigram
                else self._odds(rows, buffer, scratch)
            )
            expected = _gather_rows(self.priors, classes[batch], scratch).astype(
                table.dtype, copy=False
            )
            expected *= factors
            if not self.is_unigram:
                expected *= (freqs[batch] / np.einsum("co->c", expected))[:, None]
            if is_shard:
                rows = rows - first_row
                in_shard = _in_bounds(rows, len(table)).nonzero()
                rows = rows[in_shard][None]
                expected = expected.take(in_shard[1], axis=0)
            _scatter_add_rows(table, rows, expected, slot_owners, buffer)

    def _choices(self, symbols: np.ndarray, bounds: np.ndarray) -> _SoftmaxExamples:
        """Build one softmax example per level on each symbol's path up to the root class."""
        features = self.settings.features
        width = self.settings.width
        positions, lagged = np.arange(len(symbols)), {}
        for distance in set().union(*features):
            lagged[distance] = np.roll(symbols, distance).astype(np.uint64)
            pad_positions = bounds[:-1, None] + np.arange(distance)
            lagged[distance][pad_positions[pad_positions < len(symbols)]] = _TEXT_START

        def hash_feature(distances: tuple[int, ...]) -> np.ndarray:
            key = np.zeros(1, np.uint64)
            for distance in distances:
                key = mix64(key + np.uint64(distance << 32)) + lagged[distance]
            return np.broadcast_to(mix64(key), len(symbols))

        root = len(self.priors) - 1
        prior_idx = self.places.take(symbols)
        levels = [(positions, prior_idx)]
        while len(non_root := np.flatnonzero(prior_idx < root * width)):
            positions = positions.take(non_root)
            classes = prior_idx.take(non_root) // width
            prior_idx = self.places.take(len(self.places) - root + classes)
            levels.append((positions, prior_idx))
        positions, prior_idx = map(np.concatenate, zip(*levels))
        classes = (prior_idx // width).astype(np.int64)
        keys = np.stack([*map(hash_feature, features)]).take(positions, axis=1)
        keys += classes.view(np.uint64)
        return _SoftmaxExamples(positions, keys, classes, prior_idx - classes * width)

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        """Hash each key to a row index in the weight table."""
        rows = np.empty(keys.size, np.uint64)
        n_rows = len(self.weights)
        for start in range(0, keys.size, _KEYS_PER_HASH):
            batch = slice(start, start + _KEYS_PER_HASH)
            hashes = mix64(keys.reshape(-1)[batch])
            # In NumPy, division by a constant is several times faster than modulo.
            np.subtract(hashes, hashes // n_rows * n_rows, out=rows[batch])
        return rows.view(np.int64).reshape(keys.shape)

    def _scratch(self) -> np.ndarray:
        """Allocate two buffers for :func:`_gather_rows`, each fitting a batch's rows as float64."""
        n_elements = (
            len(self.settings.features) * _CONTEXTS_PER_BATCH * self.settings.width
        )
        return _aligned_zeros((2, 2 * n_elements))

    def _odds(
        self, rows: np.ndarray, buffer: np.ndarray, scratch: np.ndarray
    ) -> np.ndarray:
        """Compute into ``buffer`` the factors by which each context scales the output priors."""
        odds = self._factors(rows[0], buffer)
        for feature_rows in rows[1:]:
            odds *= self._factors(feature_rows, scratch)
        return odds

    def _factors(self, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
        gathered = _gather_rows(self.weights, rows, buffer)
        return gathered if self.exponentiated else np.exp(gathered, out=gathered)


def partition_by_step(texts: DataFrame, settings: MaxEntSettings) -> WorkingCopy:
    """Write all rows partitioned by training ``step``, which is null for non-training rows."""
    step = F.when(F.col("training"), F.pmod(F.hash("symbols"), F.lit(settings.steps)))
    return WorkingCopy(texts.withColumn("step", step).drop("training"), "step")


def fit_maxent(
    corpus_df: DataFrame, symbol_counts: np.ndarray, settings: MaxEntSettings
) -> MaxEnt:
    """Train on the output of :func:`partition_by_step`, given each symbol's smoothed count.

    Tasks compute partial gradients over their texts, Spark aggregates them by table block, and only
    the weight updates are collected. Each gradient is normalized by the weight's own count, which
    suits both rare and frequent features. Partitioning affects the result only through rounding.
    Each step's files are cleaned up before the next step begins.

    A task holds either observed or expected counts for one bounded-size shard of the table. Each
    text is read once per kind and shard, but only the expected counts require softmaxes.
    """
    spark = corpus_df.sparkSession
    priors, prior_idx = _build_huffman_classes(symbol_counts, settings.width)
    weights = np.zeros(
        (_estimate_table_rows(symbol_counts, settings), settings.width), np.float32
    )
    model = MaxEnt(settings, priors, weights, prior_idx)

    cores = spark.sparkContext.defaultParallelism
    n_tasks = _choose_task_count(
        symbol_counts.sum() / settings.steps, weights.size, cores
    )
    shards = _parts(weights)
    # A union of single-partition DataFrames would run as a single task.
    tasks_per_shard = {
        kind: max(math.ceil(relative_cost * n_tasks / len(shards)), min(len(shards), 2))
        for kind, relative_cost in _RELATIVE_WORK.items()
    }
    n_reducers = math.ceil(2 * weights.nbytes / _BYTES_PER_TOTAL)
    max_weight = _MAX_LOGIT / len(settings.features)
    for step in range(settings.steps):
        texts = corpus_df.filter(F.col("step") == step).select("symbols")
        lr = 2 / len(settings.features) / math.sqrt(1 + step / 2)
        with ScratchFolder(spark, "model") as model_dir, eager_shuffle_cleanup(spark):
            shared_model = share(spark, model.for_tasks(), model_dir)
            partial_dfs = (
                _compute_partial_counts(
                    texts.coalesce(n_partitions), shared_model, shard, (kind,)
                )
                for kind, n_partitions in tasks_per_shard.items()
                for shard in shards
            )
            counts = reduce(lambda acc, df: acc.union(df), partial_dfs)
            stored = WorkingCopy(
                _moves(counts.repartition(n_reducers, "first_row"), settings, lr)
            )
            shared_model.destroy()
        with stored as updates_df:
            for first_row, update in updates_df.toLocalIterator():
                block = weights[first_row : first_row + _ROWS_PER_BLOCK]
                block += np.frombuffer(update, "<f4", block.size).reshape(block.shape)
        np.clip(weights, -max_weight, max_weight, out=weights)
    return model


def unpack(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Unpack encoded texts into a flat symbol array and text boundary offsets."""
    bounds = np.cumsum([0, *map(len, texts)]) // SYMBOL.itemsize
    return np.frombuffer(bytearray().join(texts), SYMBOL), bounds


def _build_huffman_classes(
    symbol_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a Huffman tree and return its priors and each non-root node's flat index into them.

    Each class merges the lowest-count remaining symbols and classes, so frequent symbols get the
    shortest paths. The first class is padded with zero-count leaves.
    """
    n_classes = max(math.ceil((len(symbol_counts) - 1) / (width - 1)), 1)
    n_leaves = n_classes * (width - 1) + 1
    node_counts = np.pad(symbol_counts, (0, n_leaves + n_classes - len(symbol_counts)))
    sorted_leaves = np.argsort(node_counts[:n_leaves], kind="stable")
    priors = np.empty((n_classes, width), np.float32)
    prior_idx = np.empty(priors.size, SYMBOL)
    next_leaf, next_class = 0, n_leaves
    for row, parent in enumerate(range(n_leaves, n_leaves + n_classes)):
        pending_classes = np.arange(next_class, min(next_class + width, parent))
        candidates = np.concatenate(
            [sorted_leaves[next_leaf : next_leaf + width], pending_classes]
        )
        children = candidates[
            np.argsort(node_counts[candidates], kind="stable")[:width]
        ]
        next_leaf += np.count_nonzero(children < n_leaves)
        next_class += np.count_nonzero(children >= n_leaves)
        node_counts[parent] = node_counts[children].sum()
        priors[row] = node_counts[children] / node_counts[parent]
        prior_idx[children] = np.arange(row * width, (row + 1) * width)
    return priors, prior_idx


def _estimate_table_rows(symbol_counts: np.ndarray, settings: MaxEntSettings) -> int:
    """Estimate the number of rows the weight table needs.

    Each feature gets rows for its recurring contexts, and at least one weight per symbol. Like the
    vocabulary, those contexts grow roughly as the square root of the corpus size (Heaps' law).
    """
    per_feature = max(
        _ROWS_PER_ROOT * math.sqrt(symbol_counts.sum()),
        len(symbol_counts) / settings.width,
    )
    return max(math.ceil(len(settings.features) * per_feature), settings.table_rows)


def _choose_task_count(n_symbols: float, weights: int, cores: int) -> int:
    """Choose the number of tasks for a training step.

    Each task can emit a full table, so its input size is scaled with the table size. Total shuffle
    output then grows no faster than the corpus.
    """
    target_tasks = n_symbols / max(_SYMBOLS_PER_TASK, weights / _WEIGHTS_PER_SYMBOL)
    return min(math.ceil(target_tasks), cores)


def _parts(weights: np.ndarray) -> list[slice]:
    """Split the table evenly into block-aligned shards whose counts fit a task's memory budget."""
    n_blocks = math.ceil(len(weights) / _ROWS_PER_BLOCK)
    n_rows = _ROWS_PER_BLOCK * math.ceil(
        n_blocks / math.ceil(weights.nbytes / _BYTES_PER_PART)
    )
    return [
        slice(first_row, first_row + n_rows)
        for first_row in range(0, len(weights), n_rows)
    ]


def _in_bounds(values: np.ndarray, size: int) -> np.ndarray:
    return (values >= 0) & (values < size)


def _count_hash_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort hashes by their high bits and return an index and length for each run of equal hashes.

    The original index is packed into the low bits, because sorting values is several times faster
    than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    packed = keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    order = np.sort(packed).view(np.int64) & ((1 << index_bits) - 1)
    sorted_keys = keys.take(order)
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
    run_bounds = np.flatnonzero(is_boundary)
    return order.take(run_bounds[:-1]), np.diff(run_bounds).astype(np.float32)


def _iter_context_batches(rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and row indices of each batch of contexts, sized to fit the CPU cache."""
    for start in range(0, rows.shape[1], _CONTEXTS_PER_BATCH):
        batch = slice(start, start + _CONTEXTS_PER_BATCH)
        yield batch, rows[:, batch]


def _gather_rows(
    table: np.ndarray, rows: np.ndarray, buffer: np.ndarray | None
) -> np.ndarray:
    """Copy rows into ``buffer``, which unlike a new array is aligned and already in CPU cache."""
    gathered = np.ndarray((len(rows), table.shape[1]), table.dtype, buffer)
    # Prefetch by reading one element of each row, so that the cache misses overlap.
    gathered[:, 0] = table[:, 0][rows]
    # In its default mode, ``take`` would buffer its output in a temporary copy.
    return table.take(rows, axis=0, out=gathered, mode="clip")


def _scatter_add_rows(
    table: np.ndarray,
    rows: np.ndarray,
    values: np.ndarray,
    slot_owners: np.ndarray,
    buffer: np.ndarray | None = None,
) -> None:
    """Scatter-add ``values`` into ``table`` at each feature's row indices in ``rows``.

    Element-wise scatter is expensive, so row indices are hashed into the scratch array
    ``slot_owners`` to detect collisions. The last write to each slot is applied as a whole row, one
    feature at a time, so the row is still in cache when it is written back. Colliding writes are
    redirected to the final target row, which is restored. Only those are then scattered, with
    pairs of floats viewed as complex numbers.
    """
    write_ids = np.arange(rows.size, dtype=slot_owners.dtype)
    targets = rows.flatten()
    slots = targets & (_SCATTER_SLOTS - 1)
    slot_owners[slots] = write_ids
    (collisions,) = (slot_owners.take(slots) != write_ids).nonzero()
    targets[collisions] = last_target = targets[-1]
    saved_row = table[last_target].copy()
    row_view = table.view(f"V{table.strides[0]}")
    for feature_rows in targets.reshape(rows.shape):
        table[last_target] = saved_row
        sums = _gather_rows(table, feature_rows, buffer)
        sums += values
        row_view.put(feature_rows, sums.view(row_view.dtype))
    if len(collisions):
        paired = table.view(np.result_type(table, np.complex64))
        flat_idx = rows.take(collisions)[:, None] * paired.shape[1] + np.arange(
            paired.shape[1]
        )
        colliding_values = values.take(collisions, axis=0, mode="wrap").view(
            paired.dtype
        )
        np.add.at(paired.reshape(-1), flat_idx.ravel(), colliding_values.ravel())


def _aligned_zeros(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate a zeroed float32 array, aligned so its rows span as few cache lines as possible."""
    buffer = np.zeros(math.prod(shape) + _ALIGNMENT, np.float32)
    offset = -buffer.ctypes.data % _ALIGNMENT // buffer.itemsize
    return buffer[offset : offset + math.prod(shape)].reshape(shape)


def _compute_partial_counts(
    texts: DataFrame,
    shared_model: MemoryMappedValue[MaxEnt] | Broadcast[MaxEnt],
    shard: slice = slice(0, None),
    kinds: tuple[str, ...] = _KINDS,
) -> DataFrame:
    """Compute per-task counts of ``kinds`` for each block of a shard, omitting all-zero rows."""

    def flush(counts: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
        for first_row in range(0, counts.shape[1], _ROWS_PER_BLOCK):
            block = counts[:, first_row : first_row + _ROWS_PER_BLOCK]
            if len(
                rows := np.flatnonzero((block > threshold).any(axis=(0, 2))).astype(
                    "<u2"
                )
            ):
                columns = {"rows": [rows.tobytes()], _OBSERVED: [b""], _EXPECTED: [b""]}
                for kind, values in zip(kinds, block.take(rows, axis=1)):
                    columns[kind] = [_serialize_counts(values, kind)]
                yield pa.record_batch(
                    {"first_row": [shard.start + first_row], **columns}
                )
                block[:, rows] = 0

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared_model.value
        counts = _aligned_zeros((len(kinds), *model.weights[shard].shape))
        symbols_since_flush = 0
        for batch in batches:
            for symbols, bounds in map(
                unpack, chunks(batch["symbols"], SYMBOL_CHUNK_BYTES)
            ):
                model.add_counts(counts, symbols, bounds, shard.start, kinds)
                symbols_since_flush += len(symbols)
                # Large float32 sums would lose small increments, so flush only those rows early.
                if symbols_since_flush >= _SYMBOLS_PER_SUM:
                    yield from flush(counts, _LARGE_COUNT_THRESHOLD)
                    symbols_since_flush = 0
        yield from flush(counts, 0)

    return texts.mapInArrow(count_partition, _BLOCK_SCHEMA)


def _moves(counts: DataFrame, settings: MaxEntSettings, lr: float) -> DataFrame:
    """Compute each block's weight update (``move``) from counts already partitioned by block."""

    def compute_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_sums = defaultdict(lambda: np.zeros((2, _ROWS_PER_BLOCK, settings.width)))
        for batch in batches:
            for first_row, packed_rows, *count_fields in zip(*batch.columns):
                rows = np.frombuffer(packed_rows.as_buffer(), "<u2")
                idx = rows if len(rows) < _ROWS_PER_BLOCK else slice(None)
                for kind, field, total in zip(
                    _KINDS, count_fields, block_sums[first_row.as_py()]
                ):
                    if len(packed := field.as_buffer()):
                        total[idx] += _deserialize_counts(
                            packed, kind, (len(rows), settings.width)
                        )
        for first_row, total in block_sums.items():
            observed, expected = total.astype(np.float32)
            update = (
                lr
                * (observed - expected)
                / ((observed + expected) / 2 + settings.damping)
            )
            packed = update.astype("<f4").tobytes()
            yield pa.record_batch({"first_row": [first_row], "move": [packed]})

    return counts.mapInArrow(compute_updates, "first_row long, move binary")


def _serialize_counts(counts: np.ndarray, kind: str) -> bytes:
    """Serialize counts losslessly. Only observed counts are sparse enough to compress well."""
    raw = counts.astype("<f4", copy=False).tobytes()
    return pa.compress(raw, "zstd", asbytes=True) if kind == _OBSERVED else raw


def _deserialize_counts(
    packed: pa.Buffer, kind: str, shape: tuple[int, ...]
) -> np.ndarray:
    raw = (
        pa.decompress(packed, 4 * math.prod(shape), "zstd")
        if kind == _OBSERVED
        else packed
    )
    return np.frombuffer(raw, "<f4").reshape(shape)
