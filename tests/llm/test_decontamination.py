"""Tests that decontamination matches a brute-force n-gram comparison."""

import random
import re

import pytest

from effortmap.llm.decontamination import drop_contaminated, find_contamination
from effortmap.llm.queries import benchmark_overlap
from effortmap.sql import standalone_sql
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    run_sql,
    runs,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        width = min(ngram_size, len(item_words))
        ngrams = [item_words[i : i + width] for i in range(len(item_words) - width + 1)]
        for start in range(len(words) if item_words else 0):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), runs(matched_positions), sorted(matched_ids - {None})


def assert_matches_brute_force(
    spark, texts: list[str | None], items: list[tuple], ngram_size: int
) -> list:
    actual_df = find_contamination(
        documents(spark, texts), make_dataframe(spark, items, ITEMS_SCHEMA), ngram_size
    )
    expected = [
        (n, *brute_force_overlap(text, items, ngram_size))
        for n, text in enumerate(texts)
    ]
    assert sorted(actual_df.collect()) == expected
    return [spans for _, _, spans, _ in expected]


def test_sample_overlap_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, standalone_sql("benchmark_overlap"))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_overlap(spark, sample_dir), expected)


@pytest.mark.parametrize("size", [7, 10])
def test_handles_ties_and_overlaps_with_two_word_vocabulary(spark, as_if_large, size):
    rng = random.Random(size)

    def make_random_text(length: int) -> str:
        return " ".join(rng.choices(["yes", "No"], k=length))

    items = [(n, make_random_text(rng.randint(6, 25))) for n in range(12)]
    assert any(
        assert_matches_brute_force(
            spark,
            [make_random_text(rng.randint(0, 70)) for _ in range(60)],
            items,
            size,
        )
    )


def test_flags_ten_word_overlap_but_not_nine(spark):
    item_words = generate_text("item", 30).split()
    passages = [
        " ".join(item_words[n : n + size]) for size in (10, 9) for n in range(21)
    ]
    texts = [
        f"{generate_text(1, 5, 'ru')}, {passage.upper()}; {generate_text(2, 5, 'ru')}"
        for passage in passages
    ]
    assert (
        assert_matches_brute_force(spark, texts, [(1, " ".join(item_words))], 10)
        == [[(5, 15)]] * 21 + [[]] * 21
    )


def test_handles_short_null_and_duplicate_items_on_edge_case_texts(spark):
    items = [
        (1, "one"),
        (1, "one"),
        (1, "12, 345"),
        (None, "two words"),
        (2, None),
        (3, "?!"),
    ]
    items += [(10, "same " * 12), (9, "same same"), (4, "日本語"), (5, "x" * 3000)]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, "split by two", "words of two texts"], items, 10
    )


def test_drops_only_contaminated_rows(spark, either_size):
    leaked_text = generate_text("item", 10)
    rows = [
        (1, leaked_text, "a"),
        (1, "clean", "b"),
        (None, leaked_text, "c"),
        (None, None, "d"),
        (2, "", "e"),
    ]
    docs = make_dataframe(
        spark, [*rows, rows[-1]], "doc_id long, text string, key string"
    )
    clean_df = drop_contaminated(
        docs, make_dataframe(spark, [(1, leaked_text)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "key") == [("b",), ("d",), ("e",), ("e",)]
