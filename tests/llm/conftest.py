"""Fixtures for edge-case and empty text corpora."""

import os

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_tables


@pytest.fixture(scope="session")
def tokenizer_dir() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write synthetic documents with nulls in all columns, duplicate rows/IDs and a long text."""
    regular_docs = [
        (i, generate_text(i, 90, lang), lang, "web", 1)
        for i, lang in enumerate(["en", "de"] * 12)
    ]
    text_edge_cases = [
        (100 + i, text, None if i % 2 else "en")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    id_edge_cases = [
        (None, generate_text("no id", 90), "en"),
        (None, None),
        regular_docs[0],
        (1, generate_text("same id", 90), "en"),
        (-(1 << 63), generate_text("least id", 90, "de"), "de"),
        ((1 << 63) - 1, generate_text("long", 250_000), "en"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=regular_docs + text_edge_cases + id_edge_cases,
        labels=[
            (0, 1),
            (0, 1),
            (1, 0),
            (1, 1),
            (3, None),
            (None, 1),
            (4, 7),
            (100, 0),
            (999, 1),
        ],
        benchmark=[
            (1, regular_docs[5][1][:150]),
            (1, "one"),
            (None, "two words"),
            (2, None),
            (3, ""),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))
