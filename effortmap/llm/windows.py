"""Sliding-window operations on the symbols of multiple texts concatenated into one array.

``bounds`` holds the index of each text's first symbol, plus a final end offset.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BLOCK = 1 << 15


class FingerprintSegments(NamedTuple):
    """Symbol ranges ``[start, stop)`` within which all windows share a fingerprint.

    ``is_tied`` marks segments whose windows take that fingerprint from different positions. Only
    these segments can contain duplicate windows.
    """

    start: np.ndarray
    stop: np.ndarray
    fingerprint: np.ndarray
    is_tied: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    values = values * _MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` symbols."""
    seeds = symbols.astype(np.uint64) + np.uint64(width << 40)
    return mix64(
        mix64(_sliding_reduce(seeds, width, lambda left, right: mix64(left) + right))
    )


def text_index_per_symbol(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each symbol."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def window_start_mask(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of start positions where a window of ``width`` symbols fits within its text."""
    sizes = np.diff(bounds)
    tail_sizes = np.minimum(sizes, width - 1)
    run_lengths = np.column_stack([sizes - tail_sizes, tail_sizes]).ravel()
    return np.repeat(np.tile([True, False], len(sizes)), run_lengths)


def winnow(
    symbols: np.ndarray, bounds: np.ndarray, width: int, gram: int
) -> FingerprintSegments:
    """Fingerprint each window of ``width`` symbols with the minimum hash of its ``gram``-grams.

    Identical windows get the same fingerprint at any position, and adjacent windows usually share
    one. Each window belongs to exactly one segment, and segments are shorter than ``2 * width``.
    """
    ngrams_per_window = width - gram + 1
    in_bounds = window_start_mask(bounds, width)
    min_hash = np.zeros(len(symbols), np.uint64)
    min_is_last = np.zeros(len(symbols), bool)
    for offset in range(0, len(symbols) - width + 1, _WINDOWS_PER_BLOCK):
        hashes = hash_ngrams(
            symbols[offset : offset + _WINDOWS_PER_BLOCK + width - 1], gram
        )
        minima = _sliding_reduce(hashes, ngrams_per_window, np.minimum)
        min_hash[offset : offset + len(minima)] = minima
        min_is_last[offset : offset + len(minima)] = (
            minima == hashes[ngrams_per_window - 1 :]
        )

    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = (min_hash[1:] != min_hash[:-1]) | (
        in_bounds[1:] != in_bounds[:-1]
    )
    is_boundary[bounds] = True
    edges = np.flatnonzero(is_boundary)
    for run in np.flatnonzero(np.diff(edges) > ngrams_per_window):
        is_boundary[edges[run] : edges[run + 1] : ngrams_per_window] = True
    edges = np.flatnonzero(is_boundary)
    valid = in_bounds[edges[:-1]]
    start = edges[:-1][valid]
    is_tied = np.logical_or.reduceat(min_is_last & ~is_boundary[:-1], edges[:-1])[valid]
    return FingerprintSegments(
        start, edges[1:][valid] + width - 1, min_hash[start].view(np.int64), is_tied
    )


def text_index_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text containing each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def group_by_text(bounds: np.ndarray, start: np.ndarray, **fields: object) -> pa.Array:
    """Group sorted positions into one struct list per text, with ``start`` relative to the text."""
    fields = {"start": start - bounds[text_index_at(bounds, start)], **fields}
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(start, bounds).astype(np.int32), structs
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values
