"""Split a chunk of texts into words stored as flat arrays."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SPACE = ord(" ")


def _build_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lowercases A-Z and maps non-word bytes to spaces."""
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(byte.lower() if is_word_byte(byte) else b" " for byte in all_bytes)


# These split words on ASCII whitespace and on non-alphanumeric ASCII characters, respectively.
NON_WHITESPACE_TABLE = _build_translation_table(lambda byte: not byte.isspace())
ALPHANUMERIC_TABLE = _build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)


class Words(NamedTuple):
    """Words stored contiguously in ``data``, each followed by one space.

    Word ``i`` begins at byte ``starts[i]``, and text ``j`` at word ``bounds[j]``. Both arrays
    include a final end offset.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = self.starts - np.arange(len(self.starts))
        return binary_array(self.data[self.data != SPACE], offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.strings().dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def phrases(self, word_starts: np.ndarray, word_stops: np.ndarray) -> list[bytes]:
        """Return the words of each non-empty range, joined by spaces."""
        data = self.data.tobytes()
        byte_ranges = zip(
            self.starts[word_starts].tolist(), (self.starts[word_stops] - 1).tolist()
        )
        return [data[start:stop] for start, stop in byte_ranges]


def split_words(texts: list[bytes], translation_table: bytes) -> Words:
    """Normalise texts with ``translation_table`` and split them on spaces."""
    data = np.frombuffer(
        b" ".join([*texts, b""]).translate(translation_table), np.uint8
    )
    keep_mask = data != SPACE
    word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    data = data[keep_mask]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    starts = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
    return Words(data, starts, np.searchsorted(word_ends, text_starts))


def binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of a :func:`binary_array`."""
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
