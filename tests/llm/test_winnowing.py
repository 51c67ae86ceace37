"""Test the winnowing column expressions against a reference implementation."""

import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from effortmap.llm.winnowing import (
    MAX_WINDOW,
    fingerprints,
    jaccard_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_dataframe,
    generate_text,
)

PAIRS_SCHEMA = "doc_id long, a string, b string"


def brute_force_winnow(
    text: str | None, ngram_size: int, window_size: int
) -> list[tuple[int, int]]:
    """Hash each n-gram independently and select the rightmost minimum of every window."""
    word_hashes = [
        xxh64_intdigest(word, 42) for word in re.findall(rb"\S+", (text or "").encode())
    ]
    hashes = []
    for start in range(max(len(word_hashes) - ngram_size + 1, bool(word_hashes))):
        value = 0
        for word_hash in word_hashes[start : start + ngram_size]:
            value = (value << 1 | value >> 63) % 2**64 ^ word_hash
        hashes.append(value >> 8)
    signed_hashes = [value - (value >> 55 << 56) for value in hashes]
    starts = range(max(len(hashes) - window_size + 1, bool(hashes)))
    positions = range(len(hashes))
    selected = {
        min(reversed(positions[i : i + window_size]), key=signed_hashes.__getitem__)
        for i in starts
    }
    return [(position, hashes[position]) for position in sorted(selected)]


@pytest.mark.parametrize("gram, window", [(4, 8), (1, 1), (3, MAX_WINDOW)])
def test_fingerprints_match_brute_force(spark, gram, window):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 200,
        *(generate_text(n, n) for n in (*range(3, 14), 58, 59, 60, 700)),
    ]
    actual = collect_by_doc_id(
        with_fingerprints(documents(spark, texts), gram, window), "fingerprints"
    )
    assert actual == [brute_force_winnow(text, gram, window) for text in texts]


def test_long_text_is_fingerprinted_without_truncation(spark):
    text = generate_text("long", 200_000)
    actual = with_fingerprints(documents(spark, [text])).first().fingerprints
    assert actual == brute_force_winnow(text, 4, 8)


def test_ties_select_rightmost_position(spark):
    actual = (
        with_fingerprints(documents(spark, ["a " * 8]), gram=2, window=4)
        .first()
        .fingerprints
    )
    assert [fingerprint.position for fingerprint in actual] == [3, 4, 5, 6]


def test_shared_passages_at_guarantee_threshold_match_at_correct_offset(spark):
    pairs = [
        (
            n,
            f"{generate_text(n, n, 'de')} {generate_text(n, 11)} end",
            f"{generate_text(n, 11)} {generate_text(n, 30, 'fr')}",
        )
        for n in range(120)
    ]
    fingerprints_df = make_dataframe(spark, pairs, PAIRS_SCHEMA).select(
        "doc_id", *(fingerprints(F.col(c)) for c in "ab")
    )
    for offset, fingerprints_a, fingerprints_b in fingerprints_df.collect():
        assert {(position - offset, value) for position, value in fingerprints_a} & set(
            fingerprints_b
        )


def test_jaccard_similarity_of_identical_disjoint_and_overlapping_texts(spark):
    text_a = generate_text(1, 400)
    text_b = generate_text(2, 400, "de")
    pairs = [
        (0, text_a, text_a),
        (1, None, ""),
        (2, text_a, text_b),
        (3, text_a, None),
        (4, text_a, f"{text_a} {text_b}"),
    ]
    similarity = jaccard_similarity(fingerprints(F.col("a")), fingerprints(F.col("b")))
    actual = collect_by_doc_id(
        make_dataframe(spark, pairs, PAIRS_SCHEMA).withColumn("alike", similarity),
        "alike",
    )
    assert actual == [1, 1, 0, 0, pytest.approx(0.5, abs=0.08)]


def test_rejects_window_above_maximum(spark):
    with pytest.raises(ValueError, match="window"):
        fingerprints(F.lit(""), window=MAX_WINDOW + 1)
