"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

import pytest

from effortmap.learning import queries as learning
from effortmap.learning.seasons import PROFILE_TABLE
from effortmap.models import as_coded, cleaning
from effortmap.quality import coordinates, event_dates
from effortmap.quality.checks import Unique, count_violations
from effortmap.reports import contributors, growth, history, remedies, richness
from effortmap.sources.warehouse import Warehouse
from effortmap.spatial import degree_grid, density, land
from effortmap.taxonomy import species
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import (
    at,
    box,
    clean,
    make_numbered_records,
    record,
    shape,
    table,
    write_tables,
)


@pytest.fixture
def rows(spark):
    """Return a factory that builds a cleaned DataFrame from column names and row tuples."""

    def build_df(column_names, *values):
        return clean(
            spark,
            make_numbered_records(
                dict(zip(column_names.split(), row)) for row in values
            ),
        )

    return build_df


def test_date_conflicts_are_counted_by_verdict(rows):
    occurrences_df = rows(
        "event_date day",
        ("2024-05-17T08:00", 17),
        ("2024-04/2024-06", 17),
        ("2024-03-05", 3),
        ("2023-05-17", 17),
        ("spring", 17),
        (None, 17),
        ("2024-05", 32),
        ("2024", None),
    )
    assert collect_sorted_rows(
        event_dates.count_date_conflicts(occurrences_df),
        "verdict",
        "observations",
        "share",
    ) == [
        ("agrees", 3, 0.375),
        ("conflict", 1, 0.125),
        ("day_and_month_swapped", 1, 0.125),
        ("impossible_day", 1, 0.125),
        ("no_text", 1, 0.125),
        ("unreadable", 1, 0.125),
    ]


def test_precision_uses_coordinate_with_more_decimals(rows):
    occurrences_df = rows(
        "latitude longitude", (50.0, 11.0), (51.0, 11.0), (51.0, 11.25), (1.234567, 2.0)
    )
    result_df = coordinates.precision_by_publisher(occurrences_df)
    expected = [(0, 2, 1, 0.5), (2, 1, 0, 0.25), (5, 1, 0, 0.25)]
    assert (
        collect_sorted_rows(
            result_df, "decimals", "observations", "on_cell_edge", "share"
        )
        == expected
    )


def test_publisher_dependence_counts_exclusive_coverage(rows):
    occurrences_df = rows(
        "institution_code latitude species",
        ("A", 1.0, "x"),
        ("A", 1.0, "x"),
        ("A", 11.0, "x"),
        ("B", 1.0, "x"),
        ("B", 1.0, "y"),
    )
    expected = [("A", 3, 2, 1, 2, 1), ("B", 2, 1, 0, 2, 1)]
    assert (
        collect_sorted_rows(contributors.compute_publisher_dependence(occurrences_df))
        == expected
    )


def test_cohort_retention_counts_distinct_returning_observers(rows):
    visits = [("Ada", 2020), ("Bo", 2020), (None, 2020), (" ADA", 2022), ("ada", 2022)]
    visits.append(("Cy", 2022))
    expected = [(2020, 0, 2, 2, 1.0), (2020, 2, 1, 2, 0.5), (2022, 0, 1, 1, 1.0)]
    assert (
        collect_sorted_rows(
            contributors.compute_cohort_retention(rows("recorded_by year", *visits))
        )
        == expected
    )


def test_cumulative_coverage_counts_cells_and_species_in_first_observed_year(rows):
    occurrences_df = rows(
        "year latitude species", (2020, 51.0, "x"), (2021, 51.0, "y"), (2021, 56.0, "x")
    )
    world_df = (
        growth.compute_cumulative_coverage(occurrences_df)
        .filter("region = 'World'")
        .drop("region")
    )
    assert collect_sorted_rows(world_df) == [
        (2020, 1, 1, 1, 1, 1, 1),
        (2021, 2, 1, 1, 3, 2, 2),
    ]


def test_reporting_lag_uses_earliest_ingestion_per_id(spark):
    # All records are first ingested in May 2026, so the lags are -1, 0, 3 and 24 months.
    months = [(2026, 6), (2026, 5), (2026, 2), (2024, 5)]
    records = make_numbered_records(
        {"year": year, "month": month} for year, month in months
    )
    lag_df = growth.compute_reporting_lag(
        table(spark, "occurrences", [*records, record(3, ingested_at=at(400))])
    )
    assert_same_rows(
        collect_sorted_rows(lag_df.filter("region = 'World'")),
        [("World", 4, 1, 0.75, 1.5, 17.7)],
    )


def test_outings_are_grouped_by_observer_cell_and_day(rows):
    valid_rows = [
        ("Ada", 1, "x"),
        ("Ada", 1, "y"),
        ("Ada", 1, "y"),
        ("Ada", 2, "x"),
        ("Bo", 1, "x"),
    ]
    null_key_rows = [(None, 1, "x"), ("Ada", None, "x")]
    result_df = contributors.count_outings_by_list_length(
        rows("recorded_by day species", *valid_rows, *null_key_rows)
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [("Europe", 1, 2, 2, 2 / 3), ("Europe", 2, 1, 3, 1 / 3)],
    )


def test_density_is_normalized_by_land_area(spark, rows):
    # A 1-degree square at the equator is 12,364 km2. The cells contain 5, 5 and 2 squares of land.
    land_df = table(spark, "land_shapes", [shape(1, box(0, 0, 12, 1))])
    result_df = land.rank_by_land_density(
        rows("latitude longitude", (0.5, 1.0), (0.5, 11.0)), land_df
    )
    assert_same_rows(
        collect_sorted_rows(
            result_df, "grid_cell", "land_km2", "effort_ratio", "undersampled_rank"
        ),
        [("0_0", 61_820, 1.2, 2), ("0_5", 61_820, 0.0, 1), ("0_10", 24_728, 3.0, 3)],
    )


def test_correlogram_alternates_sign_for_alternating_effort(rows):
    longitude_rows = [
        (lon + 0.5,) for lon in range(4) for _ in range(1 + 3 * (lon % 2))
    ]
    correlogram = collect_sorted_rows(
        degree_grid.compute_correlogram(rows("longitude", *longitude_rows))
    )
    assert_same_rows(
        [(row[0], row[-1]) for row in correlogram], [(1, -1.0), (2, 1.0), (3, -1.0)]
    )


def test_sparse_cell_next_to_dense_cell_is_sensitive_to_grid_shift(rows):
    # In two of the four grids, the first two cells share a block, which then has the highest count.
    counts = {0: 1, 1: 9, 10: 2, 20: 3, 30: 4}
    occurrences_df = rows(
        "longitude", *[(lon + 0.5,) for lon, n in counts.items() for _ in range(n)]
    )
    result_df = degree_grid.compute_grid_shift_sensitivity(
        occurrences_df, degrees=2
    ).filter("lon_bin < 2")
    expected = [(0, "Oversampled", 0.5, 0.5), (1, "Oversampled", 1.0, 0.0)]
    assert (
        collect_sorted_rows(
            result_df, "lon_bin", "bias_category", "agreement", "undersampled_share"
        )
        == expected
    )


def test_seasonality_corrects_for_sampling_effort(rows):
    observations = [("resident", 1), ("other", 1), *[("resident", 7), ("other", 7)] * 3]
    result_df = species.compute_seasonality(
        rows("species month", *observations)
    ).filter("species = 'resident'")
    assert collect_sorted_rows(result_df.drop("species")) == [
        (1, 1, 2, 0.25, 0.5),
        (7, 3, 6, 0.75, 0.5),
    ]


def test_duplicate_keys_cause_join_fanout_and_fail_uniqueness_checks(rows):
    # Species x maps to two families, so the three records fan out to five rows per location.
    observations = [
        ("x", "F", "AA", "north"),
        ("x", "G", "AA", "south"),
        ("y", "F", "BB", "east"),
    ]
    staging_df = cleaning.staging(
        rows("species family country_code state_province", *observations)
    )
    models = {
        "species_key": as_coded.dim_species(staging_df),
        "grid_cell": as_coded.dim_geography(staging_df),
        "geo_key": as_coded.bias_metrics(staging_df),
    }
    assert [model.count() for model in models.values()] == [3, 3, 2]
    assert set(
        count_violations([Unique(key, key) for key in models], models).values()
    ) == {1}
    inflated_counts = [("AA", 10), ("BB", 5)]
    assert (
        collect_sorted_rows(models["geo_key"], "country", "total_observations")
        == inflated_counts
    )
    assert (
        collect_sorted_rows(
            as_coded.monthly_distribution(staging_df), "country", "observations"
        )
        == inflated_counts
    )
    assert collect_sorted_rows(as_coded.fanout_audit(staging_df)) == [
        ("50_10", 3, 3, 15, 5.0)
    ]


def test_raking_equalizes_margins_and_preserves_odds_ratio(rows):
    # The table [[4, 1], [1, 1]] has an odds ratio of 4, so it is raked to [[7/3, 7/6], [7/6, 7/3]].
    observations = [*[(1.0, 1)] * 4, (1.0, 2), (6.0, 1), (6.0, 2)]
    assert_same_rows(
        collect_sorted_rows(
            remedies.compute_raking_weights(
                rows("latitude month", *observations), iterations=12
            )
        ),
        [
            ("0_10", 1, 4, 7 / 12),
            ("0_10", 2, 1, 7 / 6),
            ("5_10", 1, 1, 7 / 6),
            ("5_10", 2, 1, 7 / 3),
        ],
    )


def test_rarefaction_returns_expected_species_per_sample_size(rows):
    result_df = richness.compute_rarefied_richness(
        rows("species", *zip("xxxy")), sample_sizes=(1, 2, 4, 5)
    )
    expected = [(1, 1.0), (2, 1.5), (4, 2.0)]
    assert_same_rows(
        collect_sorted_rows(result_df, "sample_size", "expected_species"), expected
    )


def test_weekly_history_applies_correction_from_its_ingestion_week(spark):
    records = [
        record(1, ingested_at=at(0)),
        record(2, ingested_at=at(1)),
        record(2, ingested_at=at(8), latitude=1.0),
    ]
    result_df = history.build_weekly_history(table(spark, "occurrences", records))
    assert collect_sorted_rows(
        result_df, "string(week_start)", "grid_cell", "total_observations"
    ) == [
        ("2026-06-21", "50_10", 2),
        ("2026-06-28", "0_10", 1),
        ("2026-06-28", "50_10", 1),
    ]


def test_survey_selection_picks_cells_that_add_species(rows):
    species_by_latitude = {
        1.0: "abc",
        6.0: "ab",
        11.0: "d",
        16.0: "efghi",
        21.0: "efghi",
    }
    observations = [
        (latitude, name)
        for latitude, names in species_by_latitude.items()
        for name in names
    ]
    survey_cells_df = remedies.select_survey_cells(
        rows("latitude species", *observations)
    )
    expected = [(1, "0_10", 3, 3), (2, "10_10", 1, 4)]
    assert (
        collect_sorted_rows(
            survey_cells_df, "pick", "grid_cell", "new_species", "covered_species"
        )
        == expected
    )


def test_density_clustering_labels_core_border_and_noise_points(rows):
    sites = [(0.005, (index + 0.5) / 100) for index in (0, 0, 1, 3, 9)]
    result_df = density.find_dense_clusters(
        rows("latitude longitude", *sites), radius=2, min_rows=3
    )
    expected = [(0, True, 0), (1, True, 0), (3, False, 0), (9, False, None)]
    assert (
        collect_sorted_rows(result_df, "lon_index", "is_core", "hotspot_lon_index")
        == expected
    )


def test_seasonal_clustering_writes_profile_table(
    spark, warehouse, tmp_path, monkeypatch
):
    observations = (
        {"latitude": 5.0 * month, "month": month}
        for month in (1, 4, 7, 10)
        for _ in range(28)
    )
    monkeypatch.setattr(Warehouse, "private", lambda _spark: warehouse)
    learning.seasonal_cell_clusters(
        spark, write_tables(tmp_path, occurrences=make_numbered_records(observations))
    )
    peaks = collect_sorted_rows(
        warehouse.read(PROFILE_TABLE), "array_position(mean_profile, 1D)", "grid_cells"
    )
    assert peaks == [(1, 1), (4, 1), (7, 1), (10, 1)]
