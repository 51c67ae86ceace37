"""Tests for matching free-text names to taxa. Names are synthetic; misspellings are intentional."""

import random
from itertools import combinations

import pytest

from effortmap.taxonomy import queries
from effortmap.taxonomy.typed_names import match_typed_names
from tests.comparison import collect_sorted_rows, run_sql_as_tuples
from tests.rows import table

TAXA = [
    (1, None, None, "GENUS", "Aegavis"),
    (2, 1, None, "SPECIES", "Aegavis borealis"),
    (3, 1, 2, "SPECIES", "Aegavis obsoleta"),
    (4, 1, None, "SPECIES", "Aegavis rubra"),
    (5, 1, None, "SPECIES", "Aegavis rubia"),
    (6, 1, None, "SPECIES", "Altavis rubra"),
]


def test_resolves_match_type_and_taxon_for_each_spelling(spark, either_size):
    expected = {
        "Aegavis borealis": ("exact", 2, 2),
        "Aegavis obsoleta": ("exact", 3, 2),
        " ÆGAVIS\tBorëalis (Møller, 1807)": ("variant", 2, 2),
        "×Aegavis_b\N{CYRILLIC SMALL LETTER O}re\N{COMBINING DIAERESIS}alis": (
            "variant",
            2,
            2,
        ),
        "Aegavis borealis minor": ("variant", 2, 2),
        "Aega vis borealis": ("variant", 2, 2),
        "A. borealis": ("abbreviated", 2, 2),
        "Aegavis sp.": ("genus", 1, 1),
        "eAgavis boreallis": ("misspelt", 2, 2),
        "A. rubra": ("ambiguous", None, None),
        "Aegavis ruba": ("ambiguous", None, None),
        "Aegavis austrina": ("none", None, None),
        "unreadable" * 900: ("none", None, None),
        "?": ("none", None, None),
        None: ("none", None, None),
    }
    typed_names_df = table(spark, "typed_names", enumerate([*expected, *expected]))
    matches = match_typed_names(typed_names_df, table(spark, "taxa", TAXA)).collect()
    assert {
        r.species: (r.match_type, r.taxon_key, r.accepted_key) for r in matches
    } == expected
    assert {row.entries for row in matches} == {2}


def test_deletion_distance_matches_brute_force_minimum(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("bdo", k=rng.randint(5, 9))) for _ in range(200)]
    taxon_names, typed_names = words[:12], words[12:]

    def get_deletion_variants(word):
        lengths = range(len(word) - 2, len(word) + 1)
        return {variant for length in lengths for variant in combinations(word, length)}

    def compute_min_distance(word):
        candidates = (
            (name, variant)
            for name in taxon_names
            for variant in get_deletion_variants(word) & get_deletion_variants(name)
        )
        return min(
            (max(len(word), len(name)) - len(variant) for name, variant in candidates),
            default=None,
        )

    taxa_df = table(
        spark,
        "taxa",
        [(n, None, None, "SPECIES", w) for n, w in enumerate(taxon_names)],
    )
    matches_df = match_typed_names(
        table(spark, "typed_names", enumerate(typed_names)), taxa_df
    )
    assert dict(collect_sorted_rows(matches_df, "species", "slips")) == {
        word: compute_min_distance(word) for word in typed_names
    }


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_counts_all_entries_and_meets_minimum_match_rate(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matches = collect_sorted_rows(
        queries.typed_name_matches(spark, data_dir), "entries", "taxon_key"
    )
    [(total_entries,)] = run_sql_as_tuples(data_dir, "SELECT count(*) FROM typed_names")
    assert sum(count for count, _ in matches) == total_entries
    assert (
        sum(count for count, key in matches if key is not None) >= 0.85 * total_entries
    )
