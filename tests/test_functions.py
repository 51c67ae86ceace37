"""Test column expressions on boundary values and edge cases."""

import math
from datetime import UTC, date, datetime
from hashlib import md5

from effortmap.functions import dates, grid, numbers, sphere, text
from effortmap.functions.categories import CATEGORIES, FIXED_THRESHOLDS, bias_category
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.rows import make_dataframe


def assert_evaluates_to(spark, column, schema, cases):
    """Check ``column`` against cases given as ``(*input_values, expected_result)`` tuples."""
    input_df = make_dataframe(
        spark, f"n int, {schema}", [(n, *case[:-1]) for n, case in enumerate(cases)]
    )
    expected = [(n, case[-1]) for n, case in enumerate(cases)]
    assert_same_rows(
        collect_sorted_rows(input_df.select("n", column.alias("result"))), expected
    )


def test_grid_bin_rounds_down(spark):
    cases = [
        (-0.1, -5),
        (-0.0, 0),
        (4.999, 0),
        (5.0, 5),
        (-5.0, -5),
        (90.0, 90),
        (None, None),
    ]
    assert_evaluates_to(spark, grid.grid_bin("x"), "x double", cases)


def test_grid_cell_names_and_labels(spark):
    schema = "lat_bin int, lon_bin int"
    assert_evaluates_to(
        spark, grid.grid_cell(), schema, [(-5, 10, "-5_10"), (None, 10, None)]
    )
    assert_evaluates_to(
        spark, grid.grid_label(), schema, [(-5, 10, "5S / 10E"), (0, -5, "0N / 5W")]
    )


def test_continent_uses_first_matching_bounding_box(spark):
    cases = [
        (15, -80, "North America"),
        (10, -80, "South America"),
        (35, 30, "Europe"),
        (30, 30, "Africa"),
        (30, 60, "Asia"),
        (-5, 180, "Oceania"),
        (-60, 0, "Other"),
        (-65, 0, "Antarctica"),
    ]
    schema = "lat_bin int, lon_bin int"
    assert_evaluates_to(spark, grid.continent(), schema, cases)
    assert_evaluates_to(
        spark, grid.continent(antarctica=False), schema, [(-65, 0, "Other")]
    )


def test_bias_category_upper_bounds_are_inclusive(spark):
    cases = [(6, 0), (7, 1), (27, 1), (28, 2), (500, 2), (501, 3)]
    labeled_cases = [(count, CATEGORIES[index]) for count, index in cases]
    assert_evaluates_to(
        spark, bias_category("x", FIXED_THRESHOLDS), "x int", labeled_cases
    )


def test_month_names_and_northern_hemisphere_seasons(spark):
    seasons = [
        (12, "Winter"),
        (2, "Winter"),
        (3, "Spring"),
        (8, "Summer"),
        (11, "Fall"),
    ]
    assert_evaluates_to(spark, dates.season(), "month int", seasons)
    assert_evaluates_to(
        spark, dates.month_name(), "month int", [(1, "January"), (12, "December")]
    )


def test_weeks_start_on_sunday_in_utc(spark):
    cases = [
        (datetime(2026, 6, 21, tzinfo=UTC), date(2026, 6, 21)),
        (datetime(2026, 6, 20, 23, 59, 59, 999_999, tzinfo=UTC), date(2026, 6, 14)),
        (datetime(1969, 12, 27, 23, tzinfo=UTC), date(1969, 12, 21)),
    ]
    assert_evaluates_to(spark, dates.week_start("x"), "x timestamp", cases)


def test_parse_iso_date_accepts_only_single_valid_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-05",
        "2024-05-01/2024-05-02",
        " 2024-05-01",
        "0000-01-01",
        None,
    ]
    cases = [
        ("2024-02-29T23:00-11:00", date(2024, 2, 29)),
        *((x, None) for x in invalid_dates),
    ]
    assert_evaluates_to(spark, dates.parse_iso_date("x"), "x string", cases)


def test_json_values_are_coerced_or_become_null(spark):
    invalid_cases = [
        (x, None) for x in ('"NaN"', '"51,2"', '"12d"', '""', "true", "[1]", "null")
    ]
    doubles = [("12.7", 12.7), ('" -1e2 "', -100.0), ('".5"', 0.5), *invalid_cases]
    integers = [
        ("-12.7", -12),
        ('" +7 "', 7),
        ('"12.7"', None),
        ("2147483648", None),
        *invalid_cases,
    ]
    assert_evaluates_to(
        spark, numbers.json_double("parse_json(x)"), "x string", doubles
    )
    assert_evaluates_to(spark, numbers.json_int("parse_json(x)"), "x string", integers)


def test_rounded_ratio_rounds_half_up(spark):
    cases = [
        (201, 200, 1.01),
        (1, 8, 0.13),
        (2, 3, 0.67),
        (10**16, 4, 2.5e15),
        (1, 0, None),
    ]
    assert_evaluates_to(
        spark, numbers.rounded_ratio("x", "y", 2), "x bigint, y bigint", cases
    )


def test_name_normalization_only_changes_case_and_trims_spaces(spark):
    countries = [(" de ", "DE"), ("de\t", "DE\t"), ("", ""), (None, "UNKNOWN")]
    observers = [(" ÉMILE ", "émile"), ("АДА", "ада"), (" ", ""), (None, "anonymous")]
    assert_evaluates_to(spark, text.country_clean(), "country_code string", countries)
    assert_evaluates_to(spark, text.observer_key(), "recorded_by string", observers)


def test_surrogate_key_hashes_concatenated_values(spark):
    cases = [
        (2024, 5, md5(b"2024-5").hexdigest()),
        (None, 5, md5(b"<null>-5").hexdigest()),
    ]
    assert_evaluates_to(spark, text.surrogate_key("x", "y"), "x int, y int", cases)


def test_great_circle_distance_handles_date_line_and_antipodes(spark):
    km_per_degree = math.radians(sphere.EARTH_RADIUS_KM)
    longitudes_df = make_dataframe(
        spark, "x double, y double", [(179.5, -179.5), (10.0, -170.0), (3.0, 3.0)]
    )
    vectors_df = longitudes_df.withColumns(
        {"a": sphere.unit_vector("0", "x"), "b": sphere.unit_vector("0", "y")}
    )
    result_df = (
        vectors_df.groupBy("x")
        .agg(sphere.min_great_circle_km("a", "b") / km_per_degree)
        .drop("x")
    )
    assert_same_rows(collect_sorted_rows(result_df), [(0.0,), (1.0,), (180.0,)])
