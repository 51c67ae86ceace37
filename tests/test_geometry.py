"""Test the indexed spatial operators against brute-force reference implementations."""

import math
import random
from itertools import combinations, pairwise

import pytest

from effortmap.functions.sphere import EARTH_RADIUS_KM
from effortmap.operators.lattice import find_nearby_pairs
from effortmap.operators.nearest import compute_nearest_distances
from effortmap.operators.polygons import locate_points
from effortmap.operators.proximity import cluster_by_proximity
from effortmap.spatial.degree_grid import with_chebyshev_distance
from tests.comparison import (
    assert_same_rows,
    group_by_label,
    find_connected_components,
    collect_sorted_rows,
)
from tests.rows import box, make_dataframe, shape, table

POINT_SCHEMA = "id int, latitude double, longitude double"


@pytest.fixture
def chance():
    return random.Random(8)


def haversine_km(point_a, point_b):
    """Return the haversine distance in km between two (latitude, longitude) pairs."""
    y0, x0, y1, x1 = map(math.radians, (*point_a, *point_b))
    h = (
        math.sin((y1 - y0) / 2) ** 2
        + math.cos(y0) * math.cos(y1) * math.sin((x1 - x0) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h))


def polygon_contains(vertices, y, x):
    crossings = (
        (y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
        for (x0, y0), (x1, y1) in pairwise([*vertices, vertices[0]])
    )
    return sum(crossings) % 2 == 1


def test_locate_points_returns_first_containing_polygon(spark, chance):
    def random_vertex(decimals):
        return round(chance.uniform(-12, 12), decimals), round(
            chance.uniform(-12, 12), decimals
        )

    # Whole-degree vertices lie on the index's tile boundaries, as do some ray-casting rays.
    rings = [
        [random_vertex(decimals) for _ in range(9)] for decimals in (0, 0, 0, 3, 3)
    ]
    rings += [box(-14, -14, -9, 14), box(170, 80, 250, 130)]
    points = [
        (random_vertex(chance.choice([0, 6]))[0], chance.uniform(-15, 15))
        for _ in range(1500)
    ]
    points += [(85.0, 175.0), (120.0, 240.0), (120.0, 260.0), (140.0, 240.0)]
    expected = [
        (
            n,
            next(
                (k for k, ring in enumerate(rings) if polygon_contains(ring, *point)),
                None,
            ),
        )
        for n, point in enumerate(points)
    ]
    located_df = locate_points(
        make_dataframe(
            spark, POINT_SCHEMA, [(n, *point) for n, point in enumerate(points)]
        ),
        table(spark, "land_shapes", [shape(k, ring) for k, ring in enumerate(rings)]),
    )
    assert collect_sorted_rows(located_df, "id", "shape.shape_id") == expected


def test_nearest_site_is_found_at_any_distance(spark, chance, either_size):
    sites = [(chance.gauss(50, 3), chance.gauss(10, 3)) for _ in range(60)]
    sites += [(-17.0, -179.9), (88.0, 100.0), sites[0]]
    points = [(chance.uniform(-90, 90), chance.uniform(-180, 180)) for _ in range(200)]
    points += [(chance.gauss(50, 1), chance.gauss(10, 1)) for _ in range(200)]
    points += [(90.0, 0.0), (-90.0, 180.0), (-17.0, 180.0), sites[1]]
    actual_df = compute_nearest_distances(
        make_dataframe(
            spark, POINT_SCHEMA, [(n, *point) for n, point in enumerate(points)]
        ),
        ["id"],
        make_dataframe(spark, "latitude double, longitude double", sites),
        "km",
    )
    expected = [min(haversine_km(point, site) for site in sites) for point in points]
    assert_same_rows(collect_sorted_rows(actual_df), enumerate(expected))


def test_proximity_clusters_match_connected_components(spark, chance):
    def make_cluster(latitude, longitude, stddev, size):
        offsets = [
            (chance.gauss(0, stddev), chance.gauss(0, stddev)) for _ in range(size)
        ]
        return [
            (latitude + dy, (longitude + dx + 180) % 360 - 180) for dy, dx in offsets
        ]

    # Two dense clusters just within the distance threshold, and a third just beyond it.
    points = [
        *make_cluster(0, 0, 2e-4, 60),
        *make_cluster(0, 0.0096, 2e-4, 60),
        *make_cluster(0, 0.0202, 2e-4, 60),
    ]
    points += [
        *make_cluster(-17, 180, 0.03, 150),
        (89.996, 0.0),
        (89.996, 180.0),
        *[(40.0, 40.0)] * 30,
    ]
    keys = ["other" if n % 7 == 0 else "main" for n in range(len(points))]
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if keys[a] == keys[b] and haversine_km(points[a], points[b]) <= 1
    ]
    df = make_dataframe(
        spark,
        f"{POINT_SCHEMA}, key string",
        [(n, *p, keys[n]) for n, p in enumerate(points)],
    )
    actual = group_by_label(
        collect_sorted_rows(cluster_by_proximity(df, "key", 1.0), "id", "cluster")
    )
    assert actual == find_connected_components(
        [*edges, *((n, n) for n in range(len(points)))]
    )


def test_find_nearby_pairs_returns_each_pair_exactly_once(spark, chance):
    sites = {(chance.randrange(-15, 15), chance.randrange(-15, 15)) for _ in range(150)}
    df = make_dataframe(spark, "y int, x int", sites)
    expected = [
        (*a, *b)
        for a in sites
        for b in sites
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 3
    ]
    assert collect_sorted_rows(
        find_nearby_pairs(df, df, ["y", "x"], 3), "a.*", "b.*"
    ) == sorted(expected)


def test_chebyshev_distance_wraps_at_antimeridian(spark, chance):
    def random_cells(count):
        return {
            (chance.randrange(-90, 90), chance.randrange(-180, 180))
            for _ in range(count)
        }

    sources = random_cells(300) | {(0, -180)}
    targets = random_cells(8) | {(0, 179), (0, 3)}
    expected = [
        (
            y,
            x,
            min(
                max(abs(y - ty), min((x - tx) % 360, (tx - x) % 360))
                for ty, tx in targets
            ),
        )
        for y, x in sources
    ]
    schema = "lat_bin int, lon_bin int"
    actual_df = with_chebyshev_distance(
        make_dataframe(spark, schema, sources),
        make_dataframe(spark, schema, targets),
        "steps",
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)
