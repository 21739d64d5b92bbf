"""A Hamming-distance self-join of 64-bit fingerprints over a Gray-order hierarchical index.

Fingerprints are sorted by Gray code rank, so neighbours share most bits. Each node of a tree over that order
stores a mask of the bits common to all its fingerprints, along with their values. The distance between two nodes
on the bits in both masks can only grow at deeper levels, so a pair of subtrees is pruned once it exceeds the
maximum distance. See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce" (EDBT 2015).

The upper levels are DataFrames traversed with equi-joins. Their leaves are fixed-size pages of fingerprints, so a
dense region produces more pages rather than a larger task. The levels within a page are searched inside tasks.

With a single sort order, every page would have to be joined to hundreds of others. The index therefore uses
`max_distance + 1` orders, each rotated to start with a different block of bits. Two close fingerprints agree on
at least one block, so they fall on the same or nearby pages in that order, and only those pages need comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bitwise_not,
    call_function,
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from changeflow.llm.components import EDGE_SCHEMA, contract_to_stars
from changeflow.llm.tasks import Columns, map_slices
from changeflow.plans.ordered import POSITION, with_position
from changeflow.plans.reuse import materialize

PAGE_SIZE = 4096

# A node has up to 2 ** bits children in the upper levels, and two within a page.
_FAN_OUT_BITS = 6

# A position stores the row index within its partition in this many low bits, and the partition id in the high bits.
_ROW_BITS = 33

_PAIRS_PER_STEP = 1 << 14


def find_spanning_edges(
    entries: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return (`node`, `lower`) edges with the same connected components as all pairs within `max_distance` bits.

    `entries` must have one row per distinct `fingerprint`, identified by a unique `node`. Each page pair emits a
    spanning forest of its matches, so a dense cluster has about as many edges as nodes.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    pages = materialize(_build_pages(entries, max_distance + 1, page_size))
    max_page, max_partition = (
        value or 0 for value in pages.agg(F.max("page"), F.max("partition")).first()
    )
    pages = pages.withColumn(
        "number", shiftleft("partition", max_page.bit_length()) + col("page")
    )

    page_pairs = _find_candidate_page_pairs(
        pages, max_page.bit_length() + max_partition.bit_length(), max_distance
    )
    for side in ("left", "right"):
        page_entries = pages.select(
            "rotation",
            col("number").alias(side),
            col("entries").alias(f"{side}_entries"),
        )
        page_pairs = page_pairs.join(page_entries, ["rotation", side])

    def find_edges(batch: pa.RecordBatch) -> Columns:
        pairs = zip(batch["left_entries"], batch["right_entries"])
        forests = [
            _link_pages(left.values, right.values, max_distance)
            for left, right in pairs
        ]
        return dict(zip(("node", "lower"), np.hstack(forests)))

    return map_slices(
        page_pairs.select("left_entries", "right_entries"),
        "left_entries",
        find_edges,
        EDGE_SCHEMA,
    )


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit value in the reflected Gray code, to be interpreted as unsigned."""
    shifts = array(*(lit(1 << step) for step in range(6)))
    return aggregate(
        shifts,
        code,
        lambda rank, shift: rank.bitwiseXOR(
            call_function("shiftrightunsigned", rank, shift)
        ),
    )


def iter_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within `max_distance` in bounded batches. Identical pages yield each pair once."""
    is_same_page = np.array_equal(left, right)
    depth = (max(len(left), len(right)) - 1).bit_length()
    left_tree = _build_page_tree(left, depth)
    right_tree = _build_page_tree(right, depth)
    stack = [(0, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left_indices, right_indices = stack.pop()
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_tree[level],
            right_tree[level],
        )
        differing_bits = (
            left_ones[left_indices] & right_zeros[right_indices]
            | left_zeros[left_indices] & right_ones[right_indices]
        )
        candidates = np.bitwise_count(differing_bits) <= max_distance
        candidates = np.flatnonzero(
            candidates & (left_indices <= right_indices) if is_same_page else candidates
        )
        left_indices = left_indices[candidates]
        right_indices = right_indices[candidates]
        if level == depth:
            yield left_indices, right_indices
            continue
        for start in range(0, len(left_indices), _PAIRS_PER_STEP):
            a = 2 * left_indices[start : start + _PAIRS_PER_STEP]
            b = 2 * right_indices[start : start + _PAIRS_PER_STEP]
            stack.append(
                (
                    level + 1,
                    np.concatenate([a, a, a + 1, a + 1]),
                    np.concatenate([b, b + 1, b, b + 1]),
                )
            )


def _build_pages(entries: DataFrame, n_rotations: int, page_size: int) -> DataFrame:
    """Group entries into Gray-ordered pages, each with its common `ones` and `zeros` and its range of leading blocks."""
    block_bits = 64 // n_rotations
    fingerprint = col("fingerprint")
    codes = [
        shiftleft(fingerprint, shift).bitwiseOR(
            shiftrightunsigned(fingerprint, 64 - shift)
        )
        for shift in range(0, 64, block_bits)
    ]
    ranked = entries.select(
        "node", posexplode(array(*codes[:n_rotations])).alias("rotation", "code")
    )
    # Flip the sign bit so that ranks sort in unsigned order.
    ranked = ranked.withColumn("rank", gray_rank(col("code")).bitwiseXOR(-1 << 63))
    partition = shiftright(POSITION, _ROW_BITS)
    row = col(POSITION) % (1 << _ROW_BITS)
    block = shiftright("rank", 64 - block_bits)
    return (
        with_position(ranked, ["rotation", "rank"])
        .groupBy(
            "rotation",
            partition.alias("partition"),
            floor(row / page_size).alias("page"),
        )
        .agg(
            bit_and("code").alias("ones"),
            bit_and(bitwise_not("code")).alias("zeros"),
            F.min(block).alias("first_block"),
            F.max(block).alias("last_block"),
            sort_array(collect_list(struct("rank", "code", "node"))).alias("entries"),
        )
    )


def _find_candidate_page_pairs(
    pages: DataFrame, page_number_bits: int, max_distance: int
) -> DataFrame:
    """Return the (`left`, `right`) page numbers in each rotation that are not pruned at any level of the upper tree."""
    aggregations = [
        bit_and("ones"),
        bit_and("zeros"),
        F.min("first_block"),
        F.max("last_block"),
    ]
    columns = ["rotation", "number", "ones", "zeros", "first_block", "last_block"]
    parent = shiftright("number", _FAN_OUT_BITS)
    levels = [pages.select(*columns)]
    for _ in range(0, page_number_bits, _FAN_OUT_BITS):
        levels.append(
            levels[-1].groupBy("rotation", parent).agg(*aggregations).toDF(*columns)
        )

    left = col("left_child")
    right = col("right_child")
    differing_bits = (
        left["ones"]
        .bitwiseAND(right["zeros"])
        .bitwiseOR(left["zeros"].bitwiseAND(right["ones"]))
    )
    is_candidate = (left["number"] <= right["number"]) & (
        bit_count(differing_bits) <= max_distance
    )
    pairs = levels.pop().select(
        "rotation", col("number").alias("left"), col("number").alias("right")
    )
    for nodes in reversed(levels):
        for side in ("left", "right"):
            children = nodes.select(
                "rotation",
                parent.alias(side),
                struct(*columns[1:]).alias(f"{side}_child"),
            )
            pairs = pairs.join(children, ["rotation", side])
        pairs = pairs.filter(
            is_candidate & (left["last_block"] >= right["first_block"])
        )
        pairs = pairs.select(
            "rotation", left["number"].alias("left"), right["number"].alias("right")
        )
    return pairs


def _build_page_tree(codes: np.ndarray, depth: int) -> list[np.ndarray]:
    """Build the tree levels, root first. Each node stores the bits that are 1 in all its codes and those that are 0.

    Together these form the node's mask. An empty node sets every bit in both, so it never matches anything.
    """
    leaves = np.full((2, 1 << depth), np.iinfo(np.uint64).max, np.uint64)
    leaves[:, : len(codes)] = codes, ~codes
    levels = [leaves]
    for _ in range(depth):
        levels.append(levels[-1][:, ::2] & levels[-1][:, 1::2])
    return levels[::-1]


def _link_pages(
    left: pa.StructArray, right: pa.StructArray, max_distance: int
) -> np.ndarray:
    left_nodes, right_nodes = (page.field("node").to_numpy() for page in (left, right))
    codes = (page.field("code").to_numpy().view(np.uint64) for page in (left, right))
    forest = np.zeros((2, 0), np.int64)
    for left_indices, right_indices in iter_close_pairs(*codes, max_distance):
        forest = contract_to_stars(
            np.hstack([forest, [left_nodes[left_indices], right_nodes[right_indices]]])
        )
    return forest
