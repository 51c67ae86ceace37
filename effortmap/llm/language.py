"""Language identification using error-correcting output codes.

Each language has a codeword, and one binary classifier on character n-grams predicts each bit
(Dietterich and Bakiri, JAIR 1995). Decoding is loss-weighted: for each language, a bit is weighted
by its classifier's accuracy on that language (Escalera, Pujol and Radeva, TPAMI 2010).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortmap.llm.frames import with_text_results
from effortmap.llm.ftrl import (
    FEATURES,
    FtrlSettings,
    SparseRows,
    shard_examples,
    fit,
    ngram_vectors,
    sample_examples,
)
from effortmap.llm.words import SPACE

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_ORDERS = (1, 2, 3)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_RANDOM_CODE_TRIALS = 50
_CHUNK_BYTES = 1 << 17


class LanguageIdModel(NamedTuple):
    """A trained language identification model.

    ``codewords`` (-1 or 1) and ``reliability`` have shape (languages, bits), and ``weights`` has
    shape (features, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        losses = sum(
            np.einsum(
                "tb,lb->tl", np.logaddexp(0, -bit * margins), self.reliability * has_bit
            )
            for bit, has_bit in ((1, self.codewords > 0), (-1, self.codewords < 0))
        )
        scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return scores / scores.sum(axis=1, keepdims=True)


def make_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for few languages, otherwise pick the best-separated random code."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.resize([1, -1], n_languages)[:, None].repeat(
        math.ceil(10 * math.log2(n_languages)), 1
    )
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def fit_languages(
    docs: DataFrame,
    max_per_language: int = 4000,
    settings: FtrlSettings = FtrlSettings(epochs=2),
) -> LanguageIdModel:
    """Train a ``lang`` classifier on at most ``max_per_language`` full documents per language.

    Rows with a null id or language are ignored. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label")).dropna()
    distinct_labels = (
        labels.select("label").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(distinct_labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = tuple(sorted(row.label for row in distinct_labels))
    codewords = make_codewords(len(languages))
    if len(languages) < 2:
        return LanguageIdModel(languages, codewords, codewords, np.zeros((FEATURES, 0)))

    examples = shard_examples(
        sample_examples(docs, labels, max_per_language, True), settings
    )
    weights = fit(
        examples, dict(zip(languages, codewords > 0)), character_vectors, settings
    )
    reliability = _compute_bit_reliability(examples.rows, languages, codewords, weights)
    return LanguageIdModel(languages, codewords, reliability, weights)


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add the prediction ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two scores differ by less than ``min_score_gap``; ties are
    broken by language name. Text that is null or has no letters is labelled ``und``, flagged as
    ambiguous and scored 0, as is all text if the model has no languages. All rows are kept,
    including duplicates, and empty input produces empty output. Existing columns pass through,
    except that any with those three names are replaced.
    """

    def identify(texts: list[bytes]) -> list:
        if not model.languages:
            return [
                [UNDETERMINED] * len(texts),
                [0.0] * len(texts),
                [True] * len(texts),
            ]
        probabilities = model.decode(character_vectors(texts).dot(model.weights))
        second_score, top_score = np.sort(np.pad(probabilities, [(0, 0), (1, 0)]))[
            :, -2:
        ].T
        predictions = np.array(model.languages, object)[probabilities.argmax(axis=1)]
        has_letters = np.array(
            [any(map(str.isalpha, t.decode(errors="replace"))) for t in texts]
        )
        return [
            np.where(has_letters, predictions, UNDETERMINED),
            top_score * has_letters,
            ~has_letters | (top_score - second_score < min_score_gap),
        ]

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_text_results(docs, schema, identify, _CHUNK_BYTES)


def character_vectors(texts: list[bytes]) -> SparseRows:
    """Vectorise lower-cased code point n-grams, collapsing runs of ASCII non-letters to a space."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *map(len, padded)])
    is_letter = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    symbols = np.where(is_letter, code_points, SPACE)[keep_indices]
    return ngram_vectors([(symbols, np.searchsorted(keep_indices, starts))], _ORDERS)


def _compute_bit_reliability(
    examples: DataFrame,
    languages: tuple[str, ...],
    codewords: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute each bit's smoothed accuracy on each language, scaled to a mean of 1 per language."""

    def predict_bits(texts: list[bytes]) -> list[list]:
        return [(character_vectors(texts).dot(weights) > 0).tolist()]

    bit_stats = (
        with_text_results(examples, "bits array<boolean>", predict_bits, _CHUNK_BYTES)
        .select("label", F.posexplode("bits").alias("bit", "is_set"))
        .groupBy("label", "bit")
        .agg(F.expr("(count_if(is_set) + 1) / (count(*) + 2)"))
    )
    positive_rates = np.full(codewords.shape, 0.5)
    for language, bit, rate in bit_stats.collect():
        positive_rates[languages.index(language), bit] = rate
    accuracy = np.where(codewords > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.mean(axis=1, keepdims=True)
