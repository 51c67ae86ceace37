"""Tests for language identification on synthetic languages."""

import numpy as np
import pytest

from effortmap.llm.language import (
    MAX_LANGUAGES,
    LanguageIdModel,
    fit_languages,
    identify_languages,
    make_codewords,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_doc_id,
    documents,
    make_dataframe,
    generate_text,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def code(spark):
    rows = [
        (n, generate_text(n, 40, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 15)
    ]
    return fit_languages(
        make_dataframe(
            spark, [*rows, (90, None, "en"), (91, "no label", None)], LABELLED_SCHEMA
        )
    )


def test_identifies_language_of_unseen_texts(spark, code):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (4, 50, 60_000)]
    docs = documents(
        spark,
        [generate_text("unseen", n_words, lang).title() for lang, n_words in cases],
    )
    actual = collect_sorted_rows(
        identify_languages(docs, code), "doc_id", "lang_pred", "ambiguous"
    )
    assert actual == [(n, lang, False) for n, (lang, _) in enumerate(cases)]


def test_texts_without_letters_are_undetermined(spark, code):
    docs = documents(spark, [None, "", " \n", "12 345", "… 😀 №", "日本語"])
    *no_letter_rows, unseen_script_row = (
        identify_languages(docs, code).orderBy("doc_id").collect()
    )
    assert {(row.lang_pred, row.score, row.ambiguous) for row in no_letter_rows} == {
        ("und", 0, True)
    }
    assert unseen_script_row.lang_pred in code.languages


def test_evenly_mixed_text_is_ambiguous_but_monolingual_text_is_not(spark, code):
    german = generate_text(1, 400, "de")
    russian = generate_text(1, 400, "ru")
    mixed_texts = [
        f"{german[:split_at]} {russian[split_at:]}" for split_at in range(600, 1400, 10)
    ]
    german_ambiguous, *mixed_ambiguous, russian_ambiguous = collect_by_doc_id(
        identify_languages(
            documents(spark, [german, *mixed_texts, russian]), code, 0.5
        ),
        "ambiguous",
    )
    assert any(mixed_ambiguous) and not german_ambiguous and not russian_ambiguous


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40])
def test_decoding_corrects_bit_errors_up_to_correction_capacity(languages):
    codewords = make_codewords(languages)
    n_bits = codewords.shape[1]
    min_distance = (
        n_bits - (codewords @ codewords.T)[np.triu_indices(languages, 1)].max()
    ) // 2
    assert min_distance > n_bits / 4 and (abs(codewords.sum(axis=0)) < languages).all()
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    model = LanguageIdModel((), codewords, np.ones(codewords.shape), np.zeros(0))
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decoding_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    uniform_model = LanguageIdModel((), codewords, np.ones((2, 2)), np.zeros(0))
    weighted_model = uniform_model._replace(
        reliability=np.array([[1.8, 0.2], [1.8, 0.2]])
    )
    assert (
        uniform_model.decode(margins).argmax(),
        weighted_model.decode(margins).argmax(),
    ) == (1, 0)


def test_random_codewords_distinguish_many_languages(spark):
    def make_text_in_script(seed: int, script: int) -> str:
        codepoint_offset = 0x4E00 + 99 * script
        return "".join(
            c if c == " " else chr(ord(c) + codepoint_offset)
            for c in generate_text(seed, 20)
        )

    rows = [(n, make_text_in_script(n, n % 9), f"l{n % 9}") for n in range(90)]
    docs = make_dataframe(spark, rows, LABELLED_SCHEMA)
    predictions_df = identify_languages(docs, fit_languages(docs.filter("doc_id < 63")))
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        lang for _, _, lang in rows
    ]


@pytest.mark.parametrize(
    "lang, expected", [("en", ("en", 1.0, False)), (None, ("und", 0.0, True))]
)
def test_handles_zero_or_one_training_language(spark, lang, expected):
    docs = make_dataframe(spark, [(1, "some words", lang)], LABELLED_SCHEMA)
    predictions_df = identify_languages(docs, fit_languages(docs))
    assert collect_sorted_rows(predictions_df, "lang_pred", "score", "ambiguous") == [
        expected
    ]


def test_rejects_too_many_distinct_languages(spark):
    docs = make_dataframe(
        spark, [(n, "", str(n)) for n in range(MAX_LANGUAGES + 1)], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="more than"):
        fit_languages(docs)
