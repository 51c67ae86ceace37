"""Detect licences with a word-level generalised suffix automaton over the licence templates.

Each file is streamed through the automaton, which returns the longest template match ending at
each word. Long matches that appear in the same order in the file and a template are chained, so
detection tolerates inserted names, changed version numbers and omitted sentences.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from effortmap.llm.automaton import SuffixAutomaton
from effortmap.llm.frames import with_text_results
from effortmap.llm.licence_texts import KNOWN_LICENCES, LicenceTemplate
from effortmap.llm.windows import text_index_at
from effortmap.llm.words import ALPHANUMERIC_TABLE, split_words

_SCAN_SCHEMA = (
    "n_words long, findings array<struct<start long, stop long, label string, name string,"
    " coverage double, covered array<struct<start long, stop long>>>>"
)


class _Match(NamedTuple):
    """A match of ``length`` words, with exclusive end offsets in the file and the template."""

    stop: int
    template_stop: int
    length: int

    @property
    def template_start(self) -> int:
        return self.template_stop - self.length


class _Finding(NamedTuple):
    start: int
    stop: int
    label: str
    name: str
    coverage: float
    covered: list[tuple[int, int]]


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = KNOWN_LICENCES,
    min_match: int = 4,
    max_gap: int = 20,
) -> DataFrame:
    """Scan each full text and add ``n_words`` and sorted ``findings`` columns, without a shuffle.

    A finding holds the word range ``[start, stop)`` in the file, the template's ``label`` and
    ``name``, the matched template spans (``covered``), and the fraction of template words matched
    (``coverage``). Matches of at least ``min_match`` words are chained across gaps of at most
    ``max_gap`` words. A template that requires full coverage is reported at every occurrence,
    regardless of its length.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null and
    empty texts have no words and no findings. Each input row, including duplicates, produces one
    output row, so empty input gives empty output. Existing ``n_words`` and ``findings`` columns are
    overwritten, and all other columns pass through.
    """
    return with_text_results(
        docs, _SCAN_SCHEMA, _Scanner(templates, min_match, max_gap).scan
    )


class _Scanner:
    def __init__(
        self, templates: Sequence[LicenceTemplate], min_match: int, max_gap: int
    ):
        words = split_words(
            [template.text.encode() for template in templates], ALPHANUMERIC_TABLE
        )
        encoded = words.strings().dictionary_encode()
        symbols = encoded.indices.to_pylist()
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._sizes = words.counts().tolist()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(
            [symbols[a:b] for a, b in pairwise(words.bounds)]
        )
        self._phrases_at = [
            [idx for idx in template_ids if templates[idx].min_coverage >= 1]
            for template_ids in self._automaton.completed
        ]

    def scan(self, texts: list[bytes]) -> list:
        words = split_words(texts, ALPHANUMERIC_TABLE)
        symbols = (
            pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        findings: list[list[_Finding]] = [[] for _ in texts]
        matches = defaultdict(list)
        for text_idx, offset, run in self._known_runs(symbols, words.bounds):
            for template_id, match in self._matches(run, offset):
                matches[text_idx, template_id].append(match)
        for (text_idx, template_id), template_matches in matches.items():
            findings[text_idx] += self._findings(template_id, template_matches)
        return [words.counts(), [sorted(text_findings) for text_findings in findings]]

    def _known_runs(self, symbols: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Return (text index, offset, symbols) for each in-vocabulary run long enough to match.

        An out-of-vocabulary word resets the automaton, so splitting on those loses no matches.
        """
        oov_positions = np.flatnonzero(symbols < 0)
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[np.concatenate([bounds, oov_positions, oov_positions + 1])] = True
        run_bounds = np.flatnonzero(is_boundary)
        min_length = min([self._min_match, *self._sizes])
        is_candidate = (np.diff(run_bounds) >= min_length) & (
            symbols[run_bounds[:-1]] >= 0
        )
        starts = run_bounds[:-1][is_candidate]
        stops = run_bounds[1:][is_candidate]
        text_indices = text_index_at(bounds, starts)
        runs = (symbols[a:b].tolist() for a, b in zip(starts.tolist(), stops.tolist()))
        return zip(
            text_indices.tolist(), (starts - bounds[text_indices]).tolist(), runs
        )

    def _matches(self, run: list[int], offset: int) -> Iterator[tuple[int, _Match]]:
        """Yield (template ID, match) for exact phrases and sufficiently long maximal matches."""
        stats = self._automaton.matching_statistics([*run, -1])
        for stop, ((state, length), (_, next_length)) in enumerate(
            pairwise(stats), offset + 1
        ):
            for template_id in self._phrases_at[state]:
                if (phrase_length := self._sizes[template_id]) <= length:
                    yield template_id, _Match(stop, phrase_length, phrase_length)
            if length >= self._min_match and next_length <= length:
                for template_id, template_stop in self._automaton.endings[state]:
                    if self._templates[template_id].min_coverage < 1:
                        yield template_id, _Match(stop, template_stop, length)

    def _findings(self, template_id: int, matches: list[_Match]) -> Iterator[_Finding]:
        label, name, _, min_coverage = self._templates[template_id]
        chains = (
            [[m] for m in matches]
            if min_coverage >= 1
            else _chain_matches(matches, self._max_gap)
        )
        for chain in chains:
            covered: list[tuple[int, int]] = []
            for match in chain:
                start = match.template_start
                while covered and start <= covered[-1][1]:
                    start = min(start, covered.pop()[0])
                covered.append((start, match.template_stop))
            coverage = (
                sum(stop - start for start, stop in covered) / self._sizes[template_id]
            )
            if coverage >= min_coverage:
                chain_start = chain[0].stop - chain[0].length
                yield _Finding(
                    chain_start, chain[-1].stop, label, name, coverage, covered
                )


def _chain_matches(matches: list[_Match], max_gap: int) -> Iterator[list[_Match]]:
    """Group matches, sorted by ``stop``, into chains ordered in both the file and the template.

    Chains are extracted greedily, starting with the one that covers the most words.
    """
    best: list[tuple[int, int]] = []
    for i, match in enumerate(matches):
        candidates = [(match.length, -1)]
        min_stop = match.stop - match.length - max_gap
        for j in range(bisect_left(matches, min_stop, key=attrgetter("stop")), i):
            prev = matches[j]
            advance = min(
                match.stop - prev.stop, match.template_stop - prev.template_stop
            )
            if advance > 0 and match.template_start > prev.template_start:
                candidates.append((best[j][0] + min(advance, match.length), j))
        best.append(max(candidates))

    unassigned = set(range(len(matches)))
    for i in sorted(unassigned, key=lambda end_idx: -best[end_idx][0]):
        chain = []
        while i in unassigned:
            unassigned.remove(i)
            chain.append(matches[i])
            i = best[i][1]
        if chain:
            yield chain[::-1]
