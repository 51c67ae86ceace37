"""Test that approximate reports match the exact results within their stated error bounds."""

import random

import numpy as np
import pyarrow as pa
import pytest

from effortmap.operators import similarity as sets
from effortmap.operators.lineage import checkpoint
from effortmap.sketches import queries, summaries
from effortmap.sources.warehouse import Warehouse
from tests.comparison import collect_sorted_rows, run_sql_as_tuples
from tests.rows import clean, make_dataframe, make_numbered_records

REGION_SUBQUERY = """(SELECT *, unnest([continent, 'World']) AS region
             FROM silver_build JOIN cell_continents USING (grid_cell))"""


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Compare rows of a key, an exact count and two distinct counts, the last two approximately."""
    assert [row[:-2] for row in estimated] == [row[:-2] for row in sorted(exact)]
    for column in (-2, -1):
        errors = [
            (abs(e[column] - x[column]), x[column])
            for e, x in zip(estimated, sorted(exact))
        ]
        assert all(error <= max(0.15 * exact_count, 3) for error, exact_count in errors)
        assert sum(
            error <= max(0.05 * exact_count, 2) for error, exact_count in errors
        ) >= 0.95 * len(errors)
        assert all(row[column] >= 1 for row in estimated)


def test_distinct_counts_per_cell(spark, data_dir):
    exact = run_sql_as_tuples(
        data_dir,
        """SELECT grid_cell, count(*), count(DISTINCT species), count(DISTINCT observer_key)
           FROM silver_build GROUP BY ALL""",
        "silver_build",
    )
    assert_close_counts(
        collect_sorted_rows(queries.approx_cell_distincts(spark, data_dir)), exact
    )


def test_distinct_counts_rolled_up(spark, data_dir):
    exact = run_sql_as_tuples(
        data_dir,
        f"""SELECT region, period, count(*), count(DISTINCT species), count(DISTINCT observer_key)
            FROM (SELECT *, unnest([(year // 10 * 10)::VARCHAR, 'ALL']) AS period FROM {REGION_SUBQUERY})
            GROUP BY ALL""",
        "silver_build",
        "cell_continents",
    )
    assert_close_counts(
        collect_sorted_rows(queries.sketch_rollup(spark, data_dir)), exact
    )


def test_sketches_stay_small_and_merge_without_double_counting(spark):
    df = spark.range(400_000).selectExpr(
        "50 AS lat_bin",
        "10 AS lon_bin",
        "int(2020 + id div 200000) AS year",
        "string(id % 1000) AS species",
        "string(id % 200000) AS observer_key",
    )
    sketches_df = Warehouse.private(spark).replace(
        "metrics.few", summaries.cell_year_sketches(df)
    )
    assert collect_sorted_rows(
        sketches_df, "count(*)", "max(length(observers)) < 9000"
    ) == [(2, True)]
    world = (
        summaries.roll_up_sketches(sketches_df)
        .filter("region = 'World' AND period = 'ALL'")
        .first()
    )
    assert world.observations == 400_000
    assert world.approx_observers == pytest.approx(200_000, rel=0.05)
    assert world.approx_species == pytest.approx(1000, rel=0.05)


def test_approx_quantiles_are_observed_counts_within_rank_error(spark, data_dir):
    exact = run_sql_as_tuples(
        data_dir,
        f"""SELECT region, list(n)
            FROM (SELECT region, count(*) AS n FROM {REGION_SUBQUERY}
                  GROUP BY region, floor(latitude * 100), floor(longitude * 100))
            GROUP BY region""",
        "silver_build",
        "cell_continents",
    )
    counts = dict(exact)
    actual = collect_sorted_rows(queries.approx_cell_quantiles(spark, data_dir))
    percentiles = (25, 50, 75, 90, 99)
    assert [row[:2] for row in actual] == [
        (r, p) for r in sorted(counts) for p in percentiles
    ]
    for region, percentile, num_cells, cut_point in actual:
        assert num_cells == len(counts[region]) and cut_point in counts[region]
        assert (
            100 * sum(n < cut_point for n in counts[region])
            <= (percentile + 0.5) * num_cells
        )
        assert (
            100 * sum(n <= cut_point for n in counts[region])
            >= (percentile - 0.5) * num_cells
        )


def test_frequent_species_are_included_and_rare_species_excluded(spark, data_dir):
    mismatches = run_sql_as_tuples(
        data_dir,
        """WITH exact AS (
               SELECT continent, species, count(*) AS n,
                      sum(count(*)) OVER (PARTITION BY continent) AS total
               FROM silver_build JOIN cell_continents USING (grid_cell) GROUP BY 1, 2)
           FROM exact FULL JOIN found USING (continent, species)
           WHERE n IS NULL OR if(approx_observations IS NULL, n >= total / 100,
               n < total / 200 OR abs(approx_observations - n) > total / 200
               OR continent_observations != total)""",
        "silver_build",
        "cell_continents",
        found=queries.approx_frequent_species(spark, data_dir),
    )
    assert mismatches == []


def test_finds_frequent_species_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 300_000, numPartitions=6).selectExpr(
        "50 AS lat_bin",
        "10 AS lon_bin",
        """CASE WHEN id % 100 = 0 THEN '' WHEN id % 100 = 1 THEN 'common'
                WHEN id % 250 = 2 THEN 'scarce' ELSE string(id) END AS species""",
    )
    actual = dict(
        collect_sorted_rows(
            summaries.find_frequent_species(df), "species", "approx_observations"
        )
    )
    assert actual == pytest.approx({"": 3000, "common": 3000}, abs=1500)


def test_similar_cells_approximate_brute_force_search(spark, data_dir):
    species_lists = run_sql_as_tuples(
        data_dir,
        """SELECT floor(latitude)::INT AS y, floor(longitude)::INT AS x, list(DISTINCT species)
           FROM silver_build WHERE y BETWEEN -90 AND 89 AND x BETWEEN -180 AND 179
           GROUP BY y, x HAVING count(DISTINCT species) >= 10""",
        "silver_build",
    )
    species = {(y, x): set(names) for y, x, names in species_lists}

    def jaccard(first, second):
        return len(species[first] & species[second]) / len(
            species[first] | species[second]
        )

    actual = collect_sorted_rows(queries.approx_similar_cells(spark, data_dir))
    scores = {row[:2]: row[4] for row in actual}
    assert len(scores) == len(actual)
    for row in actual:
        assert row[:2] != row[2:4] and row[4] == jaccard(row[:2], row[2:4]) >= 0.2
    for cell in species:
        best_score = max(
            (jaccard(cell, other) for other in species if other != cell), default=0
        )
        assert best_score < 0.3 or scores[cell] >= best_score - 0.05


def make_overlapping_sets(spark, num_sets):
    """Generate random sets of 40 out of 160 tokens, in pairs that share 20 tokens."""
    rng = random.Random(num_sets)
    membership = np.zeros((num_sets, 160), int)
    for set_id in range(0, num_sets, 2):
        tokens = rng.sample(range(160), 60)
        membership[set_id, tokens[:40]] = membership[set_id + 1, tokens[20:]] = 1
    members_df = make_dataframe(
        spark,
        "set_id bigint, token bigint",
        map(tuple, np.argwhere(membership).tolist()),
    )
    return membership, members_df.repartition(4, "set_id")


def test_finds_nearest_sets_with_a_shared_vocabulary(spark):
    membership, members_df = make_overlapping_sets(spark, 1000)
    intersection_sizes = membership @ membership.T - 40 * np.eye(len(membership))
    best_scores = (intersection_sizes / (80 - intersection_sizes)).max(axis=1)
    within_tolerance = [
        score >= best_scores[n] - 0.05
        for n, _, score in collect_sorted_rows(sets.find_nearest_sets(members_df))
    ]
    assert sum(within_tolerance) >= 0.9 * len(membership)


def test_recall_of_known_similar_pairs_stays_high_at_scale(spark):
    permutations = np.random.default_rng(0).random((10_000, 600)).argsort(axis=1)
    tokens = np.hstack([permutations[:, :150], permutations[:, 75:225]]).ravel()
    members = pa.table({"set_id": np.arange(len(tokens)) // 150, "token": tokens})
    matches_df = sets.find_nearest_sets(
        checkpoint(spark.createDataFrame(members).repartition(8, "set_id"))
    )
    assert matches_df.filter("similarity >= 1 / 3 - 0.05").count() >= 0.96 * 20_000


def test_candidate_pairs_scale_roughly_linearly_with_set_count(spark):
    small_df, large_df = (
        checkpoint(sets.compute_minhash_signatures(make_overlapping_sets(spark, n)[1]))
        for n in (1000, 2000)
    )
    for generate_pairs in (sets.band_neighbours, sets.candidates):
        assert (
            generate_pairs(large_df).count() <= 2.4 * generate_pairs(small_df).count()
        )


def test_cells_with_identical_species_match_each_other(spark, either_size):
    records = make_numbered_records(
        {"longitude": cell + 0.5, "species": f"Avis {n}"}
        for cell in range(150)
        for n in range(10)
    )
    matches_df = queries.find_similar_cells(clean(spark, records))
    assert collect_sorted_rows(matches_df, "count(*)", "min(similarity)") == [
        (150, 1.0)
    ]
