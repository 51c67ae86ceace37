"""Test reports on small, handcrafted datasets with known results.

All names and their misspellings are synthetic.
"""

from collections import Counter, defaultdict

import numpy as np
import pytest

from effortmap.functions.categories import CATEGORIES
from effortmap.models.cleaning import read_clean_rows, silver, filter_valid_records
from effortmap.quality import coordinates, rejects
from effortmap.reports import cells, continents, contributors, uncertainty
from effortmap.session import YEARS_KEY
from effortmap.taxonomy import names, species
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import at, clean, make_numbered_records, record, table


def test_quarantine_contains_every_row_dropped_from_silver(spark):
    rows = [
        record(1),
        record(1),
        record(1, year=2020, ingested_at=at()),
        record(2, year=None),
    ]
    quarantine_df = rejects.get_rejected_rows(table(spark, "occurrences", rows))
    assert collect_sorted_rows(quarantine_df, "occurrence_id", "year", "outcome") == [
        ("1", 2020, "duplicate"),
        ("1", 2024, "duplicate"),
        ("2", None, "no_year"),
    ]


def test_all_jobs_use_the_configured_year_range(spark, configure):
    configure(YEARS_KEY, "2025-2027")
    raw_df = table(spark, "occurrences", [record(1, year=2024), record(2, year=2027)])
    assert (
        collect_sorted_rows(silver(raw_df), "year")
        == collect_sorted_rows(filter_valid_records(raw_df), "year")
        == [(2027,)]
    )
    assert collect_sorted_rows(
        rejects.get_rejected_rows(raw_df), "year", "outcome"
    ) == [(2024, "bad_year")]


def test_cut_points_are_configurable(spark):
    clean_df = clean(
        spark,
        make_numbered_records(
            {"latitude": 5.0 * n} for n in range(1, 5) for _ in range(n)
        ),
    )
    actual = collect_sorted_rows(
        cells.classify_by_fixed_cuts(clean_df, (1, 2, 3)),
        "total_observations",
        "fixed_category",
    )
    assert actual == list(enumerate(CATEGORIES, 1))


def test_oversampled_continent_scores_above_zero(spark):
    clean_df = clean(
        spark, make_numbered_records([{"latitude": 51.0}] * 9 + [{"latitude": 1.0}])
    )
    actual = collect_sorted_rows(
        continents.compute_bias_scores(clean_df), "continent", "bias_score"
    )
    assert_same_rows(actual, [("Africa", -(0.5**0.5)), ("Europe", 0.5**0.5)])


def test_proposes_coordinate_repairs_that_match_the_country(spark):
    positions = [(51.5, 11.5), (11.5, 51.5), (-51.5, 11.5), (-20.0, 100.0)]
    rows = make_numbered_records(
        {"latitude": y, "longitude": x, "country_code": "aa"} for y, x in positions
    )
    settlements_df = table(spark, "settlements", [(1, "Inland", "AA", 52.0, 12.0)])
    repairs_df = coordinates.propose_repairs(clean(spark, rows), settlements_df)
    assert collect_sorted_rows(repairs_df, "occurrence_id", "repair") == [
        ("1", "swap"),
        ("2", "negate_latitude"),
    ]


def test_observer_teams_are_split_into_individuals(spark):
    entries = ["Ada", "ada|Ben", "Ben; Ada", "Ben | Cy", "Dee|dee", "|", None]
    clean_df = clean(
        spark, make_numbered_records({"recorded_by": entry} for entry in entries)
    )
    assert collect_sorted_rows(contributors.count_people_per_cell(clean_df)) == [
        ("50_10", 6, 4, 2)
    ]


def test_range_shift_is_corrected_for_sampling_effort(spark):
    rows = make_numbered_records(
        {"latitude": latitude, "year": 2000 + n}
        for n in range(1, 11)
        for latitude in [41.0] * (11 - n) + [52.0] * n
    )
    actual = collect_sorted_rows(
        species.compute_range_shifts(clean(spark, rows)), "raw_shift", "corrected_shift"
    )
    assert_same_rows(actual, [(10.0, 0.0)])


def test_unlisted_names_are_fuzzy_matched_to_species(spark, either_size):
    listed_names = ["Avis alba", "Avis alta", "Avis nigra", "Avis nigra"]
    taxa = [
        (n, None, 0 if n == 2 else None, "SPECIES", name)
        for n, name in enumerate(listed_names)
    ]
    expected = [
        (" avis  ALBA", "case_or_spacing", 0),
        ("Avis alta × sp.", "qualified", 1),
        ("Avis nigra.", "misspelt", 3),
        ("Avis nïgra", "misspelt", 3),
        ("vis nigra", "misspelt", 3),
        ("Avis alma", "ambiguous", None),
        ("Avis nirga", "none", None),
        ("", "none", None),
    ]
    rows = make_numbered_records(
        {"species": name} for name in [*listed_names, *(row[0] for row in expected)]
    )
    matches_df = names.match_names(clean(spark, rows), table(spark, "taxa", taxa))
    assert_same_rows(
        collect_sorted_rows(matches_df, "species", "match_type", "taxon_key"), expected
    )


def test_bootstrap_weights_are_poisson_and_independent_between_replicates(spark):
    weights_df = spark.range(20_000).select(
        *(uncertainty.bootstrap_weight("id", r) for r in "012")
    )
    original, first, second = np.transpose(collect_sorted_rows(weights_df))
    assert set(original) == {1}
    stats = (
        first.mean(),
        first.var(),
        np.mean(first == 0),
        np.corrcoef(first, second)[0, 1],
    )
    assert stats == pytest.approx((1, 1, np.exp(-1), 0), abs=0.03)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_bootstrap_matches_per_replicate_recount(spark, request, folder):
    clean_df = read_clean_rows(spark, request.getfixturevalue(folder))
    weights_df = clean_df.withColumn("unit", uncertainty.resampling_unit()).select(
        "grid_cell", *(uncertainty.bootstrap_weight("unit", str(r)) for r in range(21))
    )
    counts = defaultdict(int)
    for cell, *weights in collect_sorted_rows(weights_df):
        counts[cell] += np.array(weights)
    quartiles = [
        np.percentile(n[n > 0], [25, 50, 75]) for n in np.transpose([*counts.values()])
    ]
    expected = []
    for cell, n in counts.items():
        observed, *resampled = (
            CATEGORIES[sum(count > cuts)] for count, cuts in zip(n, quartiles)
        )
        interval = np.percentile(n[1:], [5, 95]).tolist()
        expected.append(
            (cell, n[0], observed, *interval, Counter(resampled)[observed] / 20)
        )
    assert_same_rows(
        collect_sorted_rows(uncertainty.bootstrap_categories(clean_df, replicates=20)),
        expected,
    )
