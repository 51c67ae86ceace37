"""Test suffix-array deduplication against a brute-force count of every window."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from effortmap.llm import repeats
from effortmap.llm.queries import repeated_bytes
from effortmap.llm.repeats import remove_repeats
from effortmap.llm.suffix_array import compute_lcp_array, build_suffix_array
from effortmap.sources.scratch import WorkingCopy
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_dataframe,
    generate_text,
    read_rows,
    runs,
)


def brute_force_remove_repeats(texts: list[str | None], width: int) -> list[tuple]:
    """Return (removed spans, kept bytes, kept text without partial characters) for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(d[i : i + width]) for i in range(len(d) - width + 1)] for d in encoded
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for text, data, doc_windows in zip(texts, encoded, windows):
        start_ranges = runs(
            i for i, window in enumerate(doc_windows) if window_counts[window] > 1
        )
        spans = runs(
            i for first, stop in start_ranges for i in range(first, stop + width - 1)
        )
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        kept_segments = [
            data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
        ]
        kept_text = text and "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )
        results.append((spans, b"".join(kept_segments), kept_text))
    return results


def assert_matches_brute_force(
    spark, texts: list[str | None], width: int, **options
) -> list[list]:
    actual = (
        remove_repeats(documents(spark, texts), width, **options)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.removed, row.kept, row.kept_text) for row in actual
    ] == brute_force_remove_repeats(texts, width)
    return [row.removed for row in actual]


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(st.sampled_from(b"\x00\x01a\xff"), min_size=1, max_size=40),
    st.integers(1, 45),
)
def test_two_stage_sort_orders_all_suffixes(values, depth):
    data = bytes(values)
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert compute_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


def test_sample_matches_brute_force(spark, sample_dir):
    texts = [row["text"] for row in read_rows(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes, _) in enumerate(
            brute_force_remove_repeats(texts, 400)
        )
        for size in [len(texts[doc_id].encode())]
    ]
    assert collect_sorted_rows(repeated_bytes(spark, sample_dir)) == expected


def test_removes_400_byte_repeats_and_keeps_399_byte_repeats(spark):
    long, short, halved = (
        generate_text(n, 200)[:size] for n, size in enumerate([400, 399, 400])
    )
    texts = [
        f"A{long}B{short}C",
        f"D{short}E{long}",
        halved,
        halved[:200],
        halved[200:],
    ]
    texts += EDGE_CASE_TEXTS
    assert assert_matches_brute_force(spark, texts, 400)[:5] == [
        [(1, 401)],
        [(401, 801)],
        [],
        [],
        [],
    ]


@pytest.mark.parametrize("width, anchor_segments", [(1, 512), (16, 512), (16, 3)])
def test_handles_skewed_anchors_overlaps_and_split_characters(
    spark, as_if_large, width, anchor_segments
):
    rng = random.Random(width)
    texts = ["".join(rng.choices("aéè😀😁", k=rng.randint(0, 90))) for _ in range(40)]
    texts += ["ab" * 50, "z" * width, "y" * (width + 1), *[texts[0]] * 20]
    assert_matches_brute_force(spark, texts, width, anchor_segments=anchor_segments)


@pytest.mark.parametrize("min_words, anchor_segments", [(50, 512), (4, 3)])
def test_word_level_deduplication_matches_brute_force(
    spark, min_words, anchor_segments
):
    rng = random.Random(min_words)
    words_50, words_49 = (
        " ".join(f"{size}{n}" for n in range(size)) for size in (50, 49)
    )
    texts = [
        f"a {words_50} b {words_49} c",
        f"d {words_49}\n{words_50}",
        f"x{words_50}",
        " ".join("z" * 51),
    ]
    fragments = ["a ", "a ", "é ", "a\n", "😀", " "]
    texts += [
        *("".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(40)),
        *EDGE_CASE_TEXTS,
    ]
    ngrams = [
        [
            (a.start(), data[a.start() : b.end()])
            for a, b in zip(words, words[min_words - 1 :])
        ]
        for data in [(text or "").encode() for text in texts]
        for words in [list(re.finditer(rb"\S+", data))]
    ]
    ngram_counts = Counter(ngram for doc_ngrams in ngrams for _, ngram in doc_ngrams)
    expected = []
    for doc_ngrams, (spans, _, _) in zip(
        ngrams, brute_force_remove_repeats(texts, 400)
    ):
        spans += [
            (start, start + len(ngram))
            for start, ngram in doc_ngrams
            if ngram_counts[ngram] > 1
        ]
        expected.append(runs(offset for span in spans for offset in range(*span)))
    result_df = remove_repeats(documents(spark, texts), 400, anchor_segments, min_words)
    assert collect_by_doc_id(result_df, "removed") == expected


def test_removes_repeat_within_single_long_document(spark):
    passage = generate_text("twice", 100)
    [spans] = assert_matches_brute_force(
        spark, [f"{passage}|{generate_text('between', 200_000)}#{passage}"], 400
    )
    assert [stop - start for start, stop in spans] == [len(passage)] * 2


def test_fetching_segments_shuffles_texts_once(spark, configure, monkeypatch, capsys):
    def explain_and_copy(df):
        if "text" in df.columns:
            df.explain()
        return WorkingCopy(df)

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(repeats, "WorkingCopy", explain_and_copy)
    remove_repeats(documents(spark, ["some text", "some more text"]), 4)
    plan_above_scan = capsys.readouterr().out.partition("Scan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_preserves_rows_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "repeated row"),
        (1, "repeated row"),
        (1, "same id"),
        (None, "no id"),
        (None, None),
    ]
    result_df = remove_repeats(
        make_dataframe(spark, [*rows, (None, "a repeat")], "doc_id long, text string"),
        5,
    )
    expected = [
        (None, None),
        (None, "a "),
        (None, "no id"),
        (1, ""),
        (1, ""),
        (1, "same id"),
    ]
    assert collect_sorted_rows(result_df, "doc_id", "kept_text") == expected
