"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from effortmap.llm.queries import simhash_groups
from effortmap.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from tests.comparison import find_connected_components, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    generate_text,
    read_rows,
)


def simhash(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int = 3
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def brute_force_simhash_groups(texts: list[str | None]) -> list[tuple[int, int, int]]:
    fingerprints = [simhash(text) for text in texts]
    group_ids = {
        n: min(group)
        for group in find_connected_components(find_near_duplicate_pairs(fingerprints))
        for n in group
    }
    return [
        (n, fingerprint, group_ids.get(n, n))
        for n, fingerprint in enumerate(fingerprints)
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    groups = brute_force_simhash_groups(
        [row["text"] for row in read_rows(sample_dir, "documents")]
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert collect_sorted_rows(simhash_groups(spark, sample_dir)) == expected


def test_groups_edge_cases_exact_duplicates_and_edit_chains(spark, as_if_large):
    words = generate_text(1, 900).split()
    revisions = []
    for step in range(40):
        words[20 * step] = "edited"
        revisions.append(" ".join(words))
    texts = [*EDGE_CASE_TEXTS, *revisions, *[generate_text(2, 30)] * 30]
    actual = collect_sorted_rows(near_duplicate_groups(documents(spark, texts)))
    assert [
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ] == brute_force_simhash_groups(texts)


@pytest.mark.parametrize("distance, bucket_size", [(0, 4), (1, 2), (3, 40), (3, 1024)])
def test_skewed_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    bit_masks = (
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 5)))
        for _ in range(400)
    )
    fingerprints = sorted({-0x123456789ABCDEF ^ mask for mask in bit_masks})
    fingerprints_df = make_dataframe(spark, zip(fingerprints), "fingerprint long")
    edges = (
        find_hamming_edges(fingerprints_df, distance, bucket_size).distinct().collect()
    )
    expected = {
        (fingerprints[a], fingerprints[b])
        for a, b in find_near_duplicate_pairs(fingerprints, distance)
    }
    assert find_connected_components(edges) == find_connected_components(expected)


def test_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(n, 50) for n in range(3))
    rows = [
        (None, text_a, "a"),
        (7, text_a, "c"),
        (7, text_a, "b"),
        (9, text_a.upper(), "a"),
        (7, text_b, "a"),
        (7, text_b, "a"),
        (None, text_c, "a"),
        (3, None, "a"),
        (4, "", "a"),
    ]
    docs_df = make_dataframe(spark, rows, "doc_id long, text string, key string")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_sorted_rows(deduplicated_df), key=rows.index) == [
        rows[2],
        rows[4],
        rows[6],
        rows[7],
    ]


def test_drop_near_duplicates_shuffles_texts_once(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    drop_near_duplicates(documents(spark, ["one text", "another text"])).explain()
    plan_above_scan = capsys.readouterr().out.partition("Scan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_rejects_max_distance_too_large_for_bucketing(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_hamming_edges(spark.range(1).toDF("fingerprint"), 4, 8)
