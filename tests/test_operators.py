"""Test the relational and graph operators against plain Python on small random datasets."""

import random
import statistics
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from effortmap.operators import dedup
from effortmap.operators.components import connected_components
from effortmap.operators.distribution import with_distribution_stats
from effortmap.operators.hierarchy import resolve_roots, resolve_lineages
from effortmap.operators.intervals import with_preceding_max, with_running_total
from effortmap.operators.joins import join_lookup, prefilter_by_keys
from effortmap.operators.medians import compute_exact_medians
from effortmap.operators.parallel import run_in_parallel
from effortmap.operators.tallies import count_by_grouping_sets
from effortmap.session import BROADCAST_BYTES_KEY
from tests.comparison import (
    assert_same_rows,
    group_by_label,
    find_connected_components,
    collect_sorted_rows,
)
from tests.rows import make_dataframe


@pytest.fixture
def chance():
    return random.Random(5)


def test_insert_skips_existing_keys_and_keeps_first_row_per_new_key(spark, either_size):
    incoming_df = make_dataframe(
        spark, "key string, place int", [("a", 1), ("b", 3), ("b", 2), ("b", 2)]
    )
    existing_df = make_dataframe(spark, "key string", [("a",), ("a",), ("z",)])
    assert collect_sorted_rows(
        dedup.select_rows_to_insert(incoming_df, existing_df, ["key"], ["place"])
    ) == [("b", 2)]


def test_top_n_two_stage_ranking_for_large_n(spark):
    df = spark.range(0, 9000, numPartitions=4).selectExpr("id % 9 = 0 AS rare", "id")
    top_n_df = dedup.rank_top_n_per_key(df, ["rare"], ["id DESC"], 1200, "place")
    expected_ids = [n for n in reversed(range(9000)) if n % 9][:1200]
    assert collect_sorted_rows(top_n_df.filter("NOT rare"), "place", "id") == list(
        enumerate(expected_ids, 1)
    )
    assert top_n_df.count() == 2200


def test_mode_is_computed_independently_per_column(spark):
    rows = [
        (1, "b", None),
        (1, "a", None),
        (1, None, "z"),
        (2, "b", None),
        (2, "b", None),
    ]
    df = make_dataframe(spark, "key int, x string, y string", [*rows, (2, "a", None)])
    modes_df = dedup.mode_per_key(df, ["key"], ["x", "y"])
    assert collect_sorted_rows(modes_df) == [(1, "a", "z"), (2, "b", None)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, chance, either_size, how):
    keys = [
        chance.choice([None, 1, 1, 1, 2, 2, chance.randrange(9)]) for _ in range(200)
    ]
    df = make_dataframe(spark, "key int, n int", zip(keys, range(200))).repartition(
        5, "n"
    )
    lookup_df = make_dataframe(
        spark, "key int, name string", [(None, "x"), (1, "a"), (1, "b"), (3, None)]
    )
    expected = collect_sorted_rows(df.join(lookup_df, "key", how))
    assert collect_sorted_rows(join_lookup(df, lookup_df, ["key"], how)) == expected


def test_lookup_join_spreads_duplicate_rows_across_partitions(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 16)
    skewed_df = spark.range(0, 1600, numPartitions=16).selectExpr("7L AS id")
    joined_df = join_lookup(skewed_df, spark.range(10), ["id"])
    partition_sizes = Counter(collect_sorted_rows(joined_df, "spark_partition_id()"))
    assert partition_sizes.total() == 1600 and max(partition_sizes.values()) <= 400


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, configure):
    configure(BROADCAST_BYTES_KEY, 10_000)
    keys_df = spark.range(0, 100_000, 100)
    actual = collect_sorted_rows(
        prefilter_by_keys(spark.range(100_000), keys_df.union(keys_df), ["id"])
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(actual)
        and len(set(actual)) == len(actual) < 4000
    )


def test_histogram_distribution_stats_match_sort_based_reference(
    spark, chance, either_size
):
    counts_by_scope = {
        "many": [chance.randrange(1, 30) ** 2 for _ in range(90)],
        "flat": [4, 4],
        "one": [9],
    }
    expected = []
    for scope, counts in counts_by_scope.items():
        stddev = statistics.stdev(counts) if len(counts) > 1 else None
        quartiles = np.percentile(counts, [25, 50, 75]).tolist()
        for n in counts:
            ranks = 1 + sum(other < n for other in counts), 1 + sum(
                other > n for other in counts
            )
            zscore = (n - statistics.mean(counts)) / stddev if stddev else None
            expected.append((scope, n, *ranks, *quartiles, zscore))
    df = make_dataframe(spark, "scope string, n bigint", [row[:2] for row in expected])
    columns = [
        "undersampled_rank",
        "oversampled_rank",
        "p25",
        "p50",
        "p75",
        "sampling_zscore",
    ]
    assert_same_rows(
        collect_sorted_rows(with_distribution_stats(df, "n", columns, ["scope"])),
        expected,
    )


def test_medians_are_exact(spark, chance, either_size):
    values_by_key = {
        "odd": [chance.gauss(0, 30) for _ in range(201)],
        "crowded": [-90.0, 90.0, *(chance.uniform(0, 1e-6) for _ in range(100))],
        "two heaps": [1.0] * 40 + [3.0] * 40,
        "equal": [2.5] * 50,
        "single": [-4.0],
    }
    df = make_dataframe(
        spark,
        "key string, x double",
        [(k, x) for k in values_by_key for x in values_by_key[k]],
    )
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in values_by_key.items()
    ]
    assert collect_sorted_rows(compute_exact_medians(df, "key", "x")) == sorted(
        expected
    )


def test_running_maximum_carries_across_blocks(spark, chance):
    rows = [
        (group, position, chance.choice([None, chance.randrange(1000)]))
        for group in range(3)
        for position in chance.sample(range(-200_000, 900_000, 5000), 40)
    ]
    expected = [
        (group, position, value, max(preceding, default=None))
        for group, position, value in rows
        for preceding in [
            [v for g, p, v in rows if g == group and p < position and v is not None]
        ]
    ]
    actual_df = with_preceding_max(
        make_dataframe(spark, "g int, p int, v int", rows), "g", "p", "v", "before"
    )
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_running_total_carries_across_all_block_levels(spark, chance):
    boundaries = [-(2**63), -1, 0, 2**22 - 1, 2**22, 2**44, 2**63 - 1]
    positions = sorted(
        {*boundaries, *(chance.randrange(2**bits) for bits in range(1, 63))}
    )
    amounts = [chance.randrange(9) for _ in positions]
    df = make_dataframe(
        spark, "position bigint, amount bigint", zip(positions, amounts)
    )
    expected = zip(
        positions, amounts, [None, *accumulate(amounts)], [*positions[1:], None]
    )
    assert collect_sorted_rows(with_running_total(df)) == list(expected)


def test_grouping_set_counts_distinguish_null_values_from_subtotals(spark):
    df = make_dataframe(spark, "a int, b int", [(1, None), (1, None), (None, 2)])
    by_a_df, by_a_b_df = count_by_grouping_sets(df, ["a"], ["a", "b"])
    assert collect_sorted_rows(by_a_df) == [(None, 1), (1, 2)]
    assert collect_sorted_rows(by_a_b_df) == [(None, 2, 1), (1, None, 2)]


def test_connected_components_on_path_star_and_random_graphs(
    spark, chance, either_size
):
    edges = [
        *pairwise(chance.sample(range(100), 100)),
        *((1000, leaf) for leaf in range(1001, 1040)),
        *((chance.randrange(200, 260), chance.randrange(260, 320)) for _ in range(50)),
    ]
    components_df = connected_components(
        make_dataframe(spark, "a int, b int", [*edges, *edges[:9], (5, 5)])
    )
    assert group_by_label(
        collect_sorted_rows(components_df)
    ) == find_connected_components(edges)


def test_hierarchy_resolution_handles_arbitrary_depth_and_cycles(spark, chance):
    parents = {node: node - 1 for node in range(1, 20)} | {0: None, 20: 20, 21: 404}
    parents |= {node: chance.randrange(18, 60) for node in range(22, 60)}
    expected_lineages, expected_roots = {}, []
    for start in parents:
        path = [start]
        while parents.get(path[-1]) not in (None, *path):
            path.append(parents[path[-1]])
        reaches_root = parents.get(path[-1], "unknown") is None
        expected_lineages[start] = sorted(path)
        expected_roots.append(
            (start, path[-1], len(path) - 1) if reaches_root else (start, None, None)
        )

    nodes_df = make_dataframe(spark, "key int, link int", parents.items())
    lineages_df = resolve_lineages(nodes_df, "key", "link").withColumn(
        "lineage", F.sort_array("lineage")
    )
    assert dict(collect_sorted_rows(lineages_df)) == expected_lineages
    assert_same_rows(
        collect_sorted_rows(resolve_roots(nodes_df, "key", "link")), expected_roots
    )


def test_run_in_parallel_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
