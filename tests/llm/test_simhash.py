"""Test SimHash fingerprints, the Gray-order index and connected components against brute-force implementations."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from changeflow.llm.components import EDGE_SCHEMA, connected_components
from changeflow.llm.gray_index import iter_close_pairs, gray_rank, find_spanning_edges
from changeflow.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    words_of,
)


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def reference_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    pairs = combinations(enumerate(fingerprints), 2)
    return label_connected_components(
        len(fingerprints),
        ((i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= max_distance),
    )


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of another."""
    rng = random.Random(count)
    fingerprints = [0, (1 << 64) - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        if (candidate := rng.choice(fingerprints) ^ flip_mask) not in fingerprints:
            fingerprints.append(candidate)
    return rng.sample(fingerprints, count)


def to_signed_int64(values: Iterable[int]) -> list[int]:
    return np.array(list(values), np.uint64).view(np.int64).tolist()


def test_near_duplicate_groups_match_brute_force(spark):
    originals = [generate_prose(seed, 400) for seed in range(8)]
    variants = [
        f"{text.upper()}  {generate_prose(extra_words, extra_words)}"
        for text in originals
        for extra_words in range(6)
    ]
    texts = [*EDGE_CASE_TEXTS, *variants, *originals, generate_prose(9, 5000)]
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    )
    expected = list(map(plain_fingerprint, texts))
    assert [row["fingerprint"] for row in rows] == to_signed_int64(expected)
    assert [row["component_id"] for row in rows] == reference_groups(expected, 2)
    assert len({row["component_id"] for row in rows}) < len(set(expected))


@pytest.mark.parametrize("distance, page_size", [(0, 64), (2, 3), (3, 64)])
def test_index_preserves_connectivity_across_pages_and_partitions(
    spark, configure, distance, page_size
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    fingerprints = generate_clustered_fingerprints(500)
    fingerprints_df = spark.createDataFrame(
        enumerate(to_signed_int64(fingerprints)), "node long, fingerprint long"
    )
    edges = find_spanning_edges(fingerprints_df, distance, page_size).collect()
    assert label_connected_components(500, edges) == reference_groups(
        fingerprints, distance
    )


def test_close_pairs_between_two_pages_match_brute_force():
    left, right = np.split(
        np.array(generate_clustered_fingerprints(900), np.uint64), [611]
    )
    actual = [
        pair for batch in iter_close_pairs(left, right, 2) for pair in zip(*batch)
    ]
    assert sorted(actual) == list(
        zip(*np.nonzero(np.bitwise_count(left[:, None] ^ right) <= 2))
    )


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 77, 1 << 63, (1 << 64) - 1]
    codes_df = spark.createDataFrame(
        [[code] for code in to_signed_int64(rank ^ rank >> 1 for rank in ranks)],
        "code long",
    )
    assert [
        row[0] for row in codes_df.select(gray_rank(col("code"))).collect()
    ] == to_signed_int64(ranks)


def test_connected_components_of_path_and_star_graphs_spanning_partitions(
    spark, configure, fine_splits
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = random.Random(0).sample(range(80), 80)
    edges = (
        [(max(pair), min(pair)) for pair in pairwise(path)]
        + [(leaf, 81) for leaf in range(82, 300)]
        + [(81, 80)]
    )
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA), links_per_block=16
        ).collect()
    )
    assert actual == {
        node: component_id
        for node, component_id in enumerate(label_connected_components(300, edges))
        if node != component_id
    }


def test_deduplication_keeps_one_row_per_group(spark):
    first_text, second_text, third_text = (
        generate_prose(seed, 50) for seed in range(3)
    )
    docs = make_documents_df(
        spark,
        [
            first_text,
            first_text,
            second_text,
            second_text,
            None,
            "",
            third_text,
            third_text,
        ],
        [5, 3, 7, 7, 9, 8, None, None],
    )
    deduplicated_df = drop_near_duplicates(
        docs.select("text", lit("mine").alias("fingerprint"), "doc_id")
    )
    assert deduplicated_df.columns == ["text", "fingerprint", "doc_id"]
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == [
        3,
        7,
        8,
        None,
        None,
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_duplicate_key_keeps_group_representative_regardless_of_row_order(spark, step):
    first_text = generate_prose(1, 200)
    second_text = generate_prose(2, 200)
    rows = [
        (1, first_text, "a"),
        (2, first_text, "b"),
        (2, second_text, "c"),
        (2, second_text, "d"),
        (2, first_text, "e"),
        (3, second_text, "f"),
    ]
    docs = spark.createDataFrame(
        rows[::step], "doc_id long, text string, fingerprint string"
    )
    assert sorted(drop_near_duplicates(docs).collect()) == [rows[0], rows[2]]
