"""Test the array helpers against pure-Python equivalents."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from effortmap.llm.frames import CHUNK_ROWS, chunks
from effortmap.llm.windows import hash_ngrams, winnow
from effortmap.llm.words import ALPHANUMERIC_TABLE, NON_WHITESPACE_TABLE, split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(st.lists(st.text("aZ9 \t\n\x0b\x1c\x00_-é😀", max_size=12), max_size=5))
def test_split_words_matches_regex_tokenization(texts):
    encoded = [text.encode() for text in texts]
    patterns = {
        NON_WHITESPACE_TABLE: rb"[^ \t-\r]+",
        ALPHANUMERIC_TABLE: rb"[a-z0-9\x80-\xff]+",
    }
    for translation_table, pattern in patterns.items():
        words = split_words(encoded, translation_table)
        tokens = words.strings().to_pylist()
        actual = [tokens[start:stop] for start, stop in pairwise(words.bounds)]
        assert actual == [re.findall(pattern, text.lower()) for text in encoded]


def test_ngram_hashes_have_no_collisions_on_short_binary_strings():
    bits = np.random.default_rng(0).integers(0, 2, 50_000, dtype=np.uint8)
    for width in (1, 2, 7, 12):
        ngrams = [bits[i : i + width].tobytes() for i in range(len(bits) - width + 1)]
        hashes = hash_ngrams(bits, width).tolist()
        assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


@hypothesis_settings
@given(
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
    st.data(),
)
def test_each_window_is_in_one_segment_and_equal_windows_share_a_fingerprint(
    texts, width, data
):
    joined = "".join(texts).encode()
    bounds = np.cumsum([0, *map(len, texts)])
    segments = winnow(
        np.frombuffer(joined, np.uint8), bounds, width, data.draw(st.integers(1, width))
    )
    windows = [
        (i, fingerprint)
        for a, b, fingerprint, _ in zip(*segments)
        for i in range(a, b - width + 1)
    ]
    expected_starts = [i for a, b in pairwise(bounds) for i in range(a, b - width + 1)]
    assert [i for i, _ in windows] == expected_starts
    window_fingerprints = {
        (joined[i : i + width], fingerprint) for i, fingerprint in windows
    }
    assert len(window_fingerprints) == len(dict(window_fingerprints))
    for start, stop, _, is_tied in zip(*segments):
        segment_windows = [
            joined[i : i + width] for i in range(start, stop - width + 1)
        ]
        assert len(segment_windows) <= width and (
            is_tied or len(set(segment_windows)) == len(segment_windows)
        )


def test_chunks_split_by_byte_size_and_row_count_without_data_loss():
    values = [b"x" * 70, b"y" * 40, b"z" * 500, *[b""] * (CHUNK_ROWS + 1)]
    actual = list(chunks(pa.array(values), 100))
    assert [len(chunk) for chunk in actual] == [2, 1, CHUNK_ROWS, 1]
    assert [value for chunk in actual for value in chunk] == values
