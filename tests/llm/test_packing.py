"""Tests for tokenization into pieces and best-fit decreasing sequence packing."""

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from effortmap.llm.packing import assemble_sequences, pack_pieces, plan_slots
from effortmap.llm.queries import packed_pieces
from effortmap.llm.tokens import tokenize_to_pieces, resolve_tokenizer_path
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    read_rows,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

PIECES_SCHEMA = "doc_id long, piece int, length long, rank string"


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the sorted sequence fill levels."""
    fill_levels: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fill_levels if fill + length <= capacity), default=0
        )
        if best_fill:
            fill_levels.remove(best_fill)
        fill_levels.append(best_fill + length)
    return sorted(fill_levels)


def get_validated_fill_levels(placements: list[tuple[int, int, int]]) -> list[int]:
    """Check (sequence, offset, length) tuples for gaps and overlaps; return sorted fill levels."""
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    assert list(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


def compute_expected_pieces(
    texts: list[str | None], tokenizer_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    pieces = []
    for doc_id, text in enumerate(texts):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        stops = range(
            len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
        )
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            token_bytes = struct.pack(f"<{stop - start}I", *token_ids[start:stop])
            pieces.append((doc_id, piece_index, start, stop - start, token_bytes))
    return pieces


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 25)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements = [
        (
            first_sequence + rank // per_sequence,
            start_offset + rank % per_sequence * length,
            length,
        )
        for length, first_rank, stop_rank, first_sequence, per_sequence, start_offset in plan_slots(
            histogram, 20
        )
        for rank in range(stop_rank - first_rank)
    ]
    assert Counter(length for _, _, length in placements) == histogram
    assert get_validated_fill_levels(placements) == best_fit_decreasing(
        list(Counter(histogram).elements()), 20
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    spaces = "  \n\t\r\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}"
    fragments = [*spaces, *"aZ'séж×1!,.😀", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 3000),
        *("".join(rng.choices(fragments, k=14)) for _ in range(3000)),
    ]
    actual = collect_sorted_rows(
        tokenize_to_pieces(
            documents(spark, texts), resolve_tokenizer_path(name), capacity=8
        )
    )
    assert actual == compute_expected_pieces(texts, name, 8)


def test_packs_entire_sample_with_high_utilization(spark, sample_dir):
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in compute_expected_pieces(texts, "byte_bpe_50k.json", 2048)
    ]
    actual = collect_sorted_rows(packed_pieces(spark, sample_dir))
    assert [row[:5] for row in actual] == expected
    fill_levels = get_validated_fill_levels(
        [(sequence_id, offset, length) for *_, length, _, sequence_id, offset in actual]
    )
    assert fill_levels == best_fit_decreasing([piece[3] for piece in expected], 2048)
    assert sum(fill_levels) > 0.99 * 2048 * len(fill_levels)


def test_packs_skewed_lengths_duplicates_and_nulls_without_overlap(spark, as_if_large):
    rows = [(n, 0, 3 if n % 2 else n % 10 + 1, "kept") for n in range(400)]
    rows += [(None, None, 4, "a"), (None, None, 4, "b"), *[(7, 0, 5, None)] * 30]
    pieces_df = make_dataframe(
        spark,
        [*rows, (1, 1, None, "x"), (1, 2, 0, "x"), (1, 3, 11, "x")],
        PIECES_SCHEMA,
    )
    packed_df = pack_pieces(pieces_df, capacity=10)
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    assert placements[:3] == [(None, None, None), (None, None, 0), (None, None, 11)]
    assert get_validated_fill_levels(placements[3:]) == best_fit_decreasing(
        [row[2] for row in rows], 10
    )
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == collect_sorted_rows(pieces_df)
    assert collect_sorted_rows(
        pack_pieces(packed_df.repartition(7), capacity=10)
    ) == collect_sorted_rows(packed_df)


def test_sequences_decode_to_original_documents(spark):
    texts = [generate_text(n, 3 + n % 9) for n in range(40)]
    pieces_df = tokenize_to_pieces(
        documents(spark, texts), resolve_tokenizer_path(), capacity=64
    )
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path()))
    decoded = {}
    for row in assemble_sequences(pack_pieces(pieces_df, capacity=64)).collect():
        token_ids = [value for (value,) in struct.iter_unpack("<I", row.ids)]
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], len(token_ids)]
        ):
            decoded[doc_id] = tokenizer.decode(token_ids[start : stop - 1])
    assert decoded == dict(enumerate(texts))
