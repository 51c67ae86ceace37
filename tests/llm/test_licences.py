"""Tests for licence scanning on synthetic documents and the underlying suffix automaton."""

import re
from textwrap import dedent

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from effortmap.llm.automaton import SuffixAutomaton
from effortmap.llm.licence_texts import (
    BASE_PHRASES,
    PARAGRAPHS,
    FULL_TEXTS,
    LicenceTemplate,
    make_phrase_template,
)
from effortmap.llm.licences import scan_licences
from effortmap.llm.queries import licence_labels
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    read_rows,
    write_tables,
)

WORDING_BY_LABEL = {template.label: dedent(template.text) for template in FULL_TEXTS}
PARAGRAPH_BY_NAME = {template.name: template.text for template in PARAGRAPHS}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def findings(spark, *texts: str, **options) -> list[list]:
    return collect_by_doc_id(
        scan_licences(documents(spark, texts), **options), "findings"
    )


def compute_base_matches(text: str | None) -> tuple:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    matches = [
        (start, label)
        for label, phrase_words in (
            (phrase.label, phrase.text.encode().split()) for phrase in BASE_PHRASES
        )
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_return_longest_matching_suffixes(templates, text):
    automaton = SuffixAutomaton([template.encode() for template in templates])
    for stop, (state, length) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        suffixes = (text[start:stop] for start in range(stop))
        longest_suffix = next(
            (s for s in suffixes if any(s in template for template in templates)), ""
        )
        assert length == len(longest_suffix)
        assert automaton.endings[state] == [
            (template_id, end)
            for template_id, template in enumerate(templates)
            for end in range(len(template) + 1)
            if longest_suffix and template[:end].endswith(longest_suffix)
        ]
        full_matches = sorted(
            n for n in automaton.completed[state] if len(templates[n]) <= length
        )
        assert full_matches == [
            n for n, t in enumerate(templates) if t and text[:stop].endswith(t)
        ]


def test_sample_base_phrases_match_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    expected = [(row["doc_id"], *compute_base_matches(row["text"])) for row in rows]
    assert (
        collect_sorted_rows(licence_labels(spark, sample_dir), *BASE_COLUMNS)
        == expected
    )


def test_finds_base_phrases_inside_longer_matches_but_not_across_documents(
    spark, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *WORDING_BY_LABEL.values(),
        "MIT-License mit\nlicense",
        "ends in mit",
        "license",
    ]
    texts += [
        "submit license",
        "apache licenses",
        f"{generate_text(1, 200_000)} Apache_License",
    ]
    labels_df = licence_labels(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert collect_sorted_rows(labels_df, *BASE_COLUMNS) == [
        (n, *compute_base_matches(t)) for n, t in enumerate(texts)
    ]


def test_each_licence_text_fully_matches_only_its_own_template(spark):
    texts = [
        f"{generate_text(1, 7, 'ru')} {template.text.upper()} конец"
        for template in FULL_TEXTS
    ]
    for template, matches in zip(
        FULL_TEXTS, findings(spark, *texts, templates=FULL_TEXTS), strict=True
    ):
        assert [(f.name, f.start, f.coverage) for f in matches] == [
            (template.name, 7, 1.0)
        ]


def test_matches_are_chained_across_edits_but_not_across_long_gaps(spark):
    words = [f"w{n}" for n in range(30)]
    template = LicenceTemplate("own", "thirty words", " ".join(words))
    edited = " ".join([*words[:10], "Example", "Holder", *words[12:20], *words[23:]])
    with_long_gap = " ".join([*words[:15], generate_text(1, 21), *words[15:]])
    reordered = " ".join([*words[20:], *words[10:20], *words[:10]])
    repeated = f"{edited} {template.text}"
    matches = findings(
        spark, edited, with_long_gap, reordered, repeated, templates=[template]
    )
    covered_spans = [(0, 10), (12, 20), (23, 30)]
    assert matches[:3] == [
        [(0, 27, "own", "thirty words", pytest.approx(25 / 30), covered_spans)],
        [],
        [],
    ]
    assert [(f.start, f.stop) for f in matches[3]] == [(0, 27), (27, 57)]


def test_labels_licence_text_that_omits_the_licence_name(spark, tmp_path):
    reworded = PARAGRAPH_BY_NAME["MIT grant"].replace("any person", "anybody")
    texts = [reworded, "Apache License. CC BY-NC 4.0", "none"]
    labels_df = licence_labels(
        spark, write_tables(tmp_path, documents=enumerate(texts))
    )
    assert collect_sorted_rows(
        labels_df, "doc_id", "base_labels", "labels", "round(score, 2)"
    ) == [
        (0, "", "mit", 0.98),
        (1, "apache", "apache,cc-by-nc", 1.0),
        (2, "", "", 0.0),
    ]


@pytest.mark.parametrize("label", ["mit", "isc", "unlicense"])
def test_short_licence_matches_in_full_with_only_its_own_label(spark, label):
    assert "IN NO EVENT SHALL THE AUTHOR" in " ".join(WORDING_BY_LABEL[label].split())
    [matches] = findings(spark, WORDING_BY_LABEL[label])
    assert {f.label for f in matches} == {label}
    full_text_matches = [
        (f.start, f.stop, f.coverage) for f in matches if f.name.endswith(" text")
    ]
    assert full_text_matches == [
        (0, compute_base_matches(WORDING_BY_LABEL[label])[0], 1.0)
    ]


def test_single_paragraph_is_labelled_without_full_licence_match(spark):
    for template, matches in zip(
        PARAGRAPHS, findings(spark, *PARAGRAPH_BY_NAME.values()), strict=True
    ):
        assert {f.label for f in matches} == {template.label}
        assert [f.name for f in matches if f.coverage == 1] == [template.name]


def test_finds_single_word_and_overlapping_phrases(spark):
    templates = [
        make_phrase_template("x", "la la"),
        make_phrase_template("y", "copyleft"),
    ]
    [matches] = findings(spark, "la la la, copyleft", templates=templates)
    assert [(f.label, f.start) for f in matches] == [("x", 0), ("x", 1), ("y", 3)]
