"""Test range sizes against a reference gift-wrapping convex hull of all grid square corners."""

import math
import random
from collections import defaultdict
from statistics import median

import pytest

from effortmap.operators.hulls import compute_hull_areas
from effortmap.quality.coordinates import longitude_outliers
from effortmap.taxonomy import queries
from effortmap.taxonomy.range_sizes import compute_range_sizes
from tests.comparison import collect_sorted_rows, run_sql_as_tuples
from tests.rows import clean, make_dataframe, make_numbered_records, table


def compute_convex_hull_area(squares):
    corners = {(x + dx, y + dy) for x, y in squares for dx in (0, 1) for dy in (0, 1)}
    start = current = min(corners)
    twice_area = 0
    while True:
        best = None
        for corner in corners - {current}:
            best = best or corner
            cross = (best[0] - current[0]) * (corner[1] - current[1])
            cross -= (best[1] - current[1]) * (corner[0] - current[0])
            if (
                cross < 0
                or cross == 0
                and math.dist(current, corner) > math.dist(current, best)
            ):
                best = corner
        twice_area += current[0] * best[1] - best[0] * current[1]
        current = best
        if current == start:
            return twice_area / 2


def find_longitude_outliers(longitudes):
    if len(longitudes) < 20:
        return set()
    near_date_line = 2 * sum(abs(x) > 90 for x in longitudes) > len(longitudes)
    centre = median(x % 360 if near_date_line else x for x in longitudes)
    deviations = [abs(math.remainder(x - centre, 360)) for x in longitudes]
    threshold = 6 * max(median(deviations), 1)
    return {x for x, deviation in zip(longitudes, deviations) if deviation > threshold}


def test_hull_areas_match_reference_for_random_squares(spark):
    rng = random.Random(3)
    groups = [
        [(rng.randint(-span, span), rng.randint(-span, span)) for _ in range(size)]
        for size in (1, 2, 3, 8, 80)
        for span in (0, 1, 4, 3000)
    ]
    rows = [(key, x, y) for key, squares in enumerate(groups) for x, y in squares]
    result_df = compute_hull_areas(
        make_dataframe(spark, "key int, x bigint, y bigint", rows), ["key"]
    )
    assert collect_sorted_rows(result_df) == [
        (key, compute_convex_hull_area(squares)) for key, squares in enumerate(groups)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_range_sizes_match_reference_for_all_species(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    positions_sql = """SELECT species, latitude, longitude FROM silver_build
        ANTI JOIN suspect_coordinates USING (occurrence_id)"""
    squares_by_species = defaultdict(list)
    valid_positions = run_sql_as_tuples(
        data_dir, positions_sql, "silver_build", "suspect_coordinates"
    )
    longitudes_sql = """SELECT species, list(longitude) FROM silver_build
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude, longitude) != (0, 0)
        GROUP BY species"""
    outliers = {
        name: find_longitude_outliers(xs)
        for name, xs in run_sql_as_tuples(data_dir, longitudes_sql, "silver_build")
    }
    for species, latitude, longitude in valid_positions:
        if longitude in outliers[species]:
            continue
        east = math.radians(longitude)
        north = math.sin(math.radians(latitude))
        squares_by_species[species].append(
            (math.floor(east * 3185.5), math.floor(north * 3185.5))
        )
    expected = [
        (
            species,
            len(squares),
            4 * len(set(squares)),
            4
            * min(
                compute_convex_hull_area(squares),
                compute_convex_hull_area((x % 20_015, y) for x, y in squares),
            ),
        )
        for species, squares in sorted(squares_by_species.items())
    ]
    result_df = queries.species_range_sizes(spark, data_dir).filter("observations > 0")
    assert (
        collect_sorted_rows(
            result_df, "species", "observations", "occupancy_km2", "extent_km2"
        )
        == expected
    )


def test_range_across_the_date_line_is_small(spark):
    records = make_numbered_records(
        {"latitude": 0.001, "longitude": lon} for lon in (179.95, 179.9, -179.95)
    )
    taxa_df = table(spark, "taxa", [(1, None, None, "SPECIES", "Avis una", "LC")])
    [row] = compute_range_sizes(clean(spark, records), taxa_df).collect()
    assert (row.occupancy_km2, row.extent_category, row.threat_status) == (
        12,
        "CR",
        "LC",
    )
    assert row.extent_km2 < 50


def test_suspect_coordinates_are_counted_but_excluded_from_extent(spark):
    valid_positions = [
        {"latitude": 51 + n % 5 / 10, "longitude": 11 + n // 5 / 10} for n in range(25)
    ]
    suspect_coordinates = ((0.0, 0.0), (11.0, 51.0), (95.0, 11.0), (51.0, -11.0))
    outliers = [{"latitude": y, "longitude": x} for y, x in suspect_coordinates]
    records = [
        *valid_positions,
        *(
            {**position, "species": "with strays"}
            for position in valid_positions + outliers
        ),
    ]
    result_df = compute_range_sizes(
        clean(spark, make_numbered_records(records)), table(spark, "taxa", [])
    )
    baseline, with_outliers = collect_sorted_rows(
        result_df, "suspect", "observations", "extent_km2", "extent_category"
    )
    assert (
        (baseline[0], with_outliers[0]) == (0, 4)
        and baseline[1:] == with_outliers[1:]
        and baseline[3] == "EN"
    )


@pytest.mark.usefixtures("either_size")
def test_longitude_outliers_use_shortest_angular_distance(spark):
    longitudes = {
        "date line": [179.5, -179.5] * 10 + [17.95],
        "greenwich": [0.5, -0.5] * 10 + [180.0],
        "worldwide": [float(x) for x in range(-180, 180, 15)],
        "too few": [11.0] * 18 + [-11.0],
    }
    records = [
        {"species": name, "longitude": x} for name, xs in longitudes.items() for x in xs
    ]
    outliers_df = longitude_outliers(clean(spark, make_numbered_records(records)))
    assert collect_sorted_rows(outliers_df, "species", "longitude") == [
        ("date line", 17.95),
        ("greenwich", 180.0),
    ]


def test_flags_undersampled_widespread_species_as_only_apparently_threatened(spark):
    widespread = [
        {"species": "wide", "latitude": y, "longitude": x}
        for y, x in ((1, 1), (1, 9), (9, 1))
    ]
    records = make_numbered_records([*widespread, *[{"species": "local"}] * 200])
    result_df = compute_range_sizes(clean(spark, records), table(spark, "taxa", []))
    columns = [
        "extent_category",
        "occupancy_category",
        "too_few_records",
        "only_looks_threatened",
    ]
    expected = [("local", "CR", "CR", False, False), ("wide", None, "EN", True, True)]
    assert collect_sorted_rows(result_df, "species", *columns) == expected
