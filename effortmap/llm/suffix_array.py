"""Task-local suffix array construction by two-stage sorting (Itoh and Tanaka, SPIRE 1999).

Suffixes are sorted by their first ``depth`` bytes only. This is enough to find repeats of that
length and avoids extra sorting cost on highly repetitive text.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ROWS_PER_COMPARISON = 1024


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in sorted suffix order.

    Only S-type suffixes (smaller than their successor) are sorted by comparison. L-type suffixes
    precede them in each first-byte bucket and are placed by induced sorting, when a scan of the
    buckets reaches their successor.
    """
    diffs = np.diff(text.astype(np.int16), append=np.int16(-1))
    run_ends = np.flatnonzero(diffs)
    is_s_type = np.repeat(diffs[run_ends] > 0, np.diff(run_ends, prepend=-1))

    # Reverse so that the stable sort puts the shorter suffix first when padding causes a tie.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    sort_keys = _prefix_view(text, depth)[s_suffixes].view(f"V{depth}").ravel()
    s_suffixes = s_suffixes[np.argsort(sort_keys, kind="stable")]

    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    cumulative_l_counts = np.cumsum(np.bincount(text[~is_s_type], minlength=256))
    suffix_array = np.empty(len(text), np.intp)
    suffix_array[np.arange(len(s_suffixes)) + cumulative_l_counts[text[s_suffixes]]] = (
        s_suffixes
    )
    bucket_heads = bucket_ends - bucket_sizes
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce(suffixes: np.ndarray) -> None:
        induced = suffixes[follows_l_type[suffixes]] - 1
        induced = induced[np.argsort(text[induced], kind="stable")]
        counts = np.bincount(text[induced], minlength=256)
        bucket_heads[:] += counts
        suffix_array[
            np.repeat(bucket_heads - np.cumsum(counts), counts)
            + np.arange(len(induced))
        ] = induced

    induce(np.array([len(text)]))
    for bucket in np.flatnonzero(bucket_sizes):
        start = bucket_ends[bucket] - bucket_sizes[bucket]
        while start < (head := bucket_heads[bucket]):
            induce(suffix_array[start:head])
            start = head
        induce(suffix_array[start : bucket_ends[bucket]])
    return suffix_array


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at ``depth``."""
    prefixes = _prefix_view(text, depth + 1)
    lcp = np.zeros(len(suffix_array), np.intp)
    for start in range(1, len(suffix_array), _ROWS_PER_COMPARISON):
        rows = prefixes[suffix_array[start - 1 : start + _ROWS_PER_COMPARISON]]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _ROWS_PER_COMPARISON] = mismatches.argmax(axis=1)
    return np.minimum(
        lcp, len(text) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    )


def _prefix_view(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a view of the first ``depth`` bytes of each suffix, padded with zeros."""
    return sliding_window_view(np.pad(text, (0, depth)), depth)
