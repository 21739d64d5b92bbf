"""Near-duplicate detection with 64-bit SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so a group of exact duplicates costs as
much as one document. Distinct fingerprints are linked through a Gray-order index and grouped into connected components.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, to_json, when

from changeflow.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from changeflow.llm.components import connected_components
from changeflow.llm.gray_index import PAGE_SIZE, find_spanning_edges
from changeflow.llm.selection import exclude_ids
from changeflow.llm.tasks import Columns, with_computed_columns, stored, text_or_empty
from changeflow.llm.words import split_on_whitespace
from changeflow.plans.reuse import materialize
from changeflow.plans.skew import first_per_key, lookup_join

SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprint(
    docs: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add or replace the long column `fingerprint`, the bitwise strict majority of the shingles' XXH64 hashes.

    Shingles are sequences of `shingle_words` consecutive words, ASCII-lowercased and joined by a space, duplicates
    included. A text with fewer words is a single shingle. Null text and text without words have fingerprint 0.
    """

    def compute(texts: pa.Array) -> Columns:
        return {"fingerprint": _compute_fingerprints(texts, shingle_words)}

    return with_computed_columns(docs, text_or_empty(text), compute, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's integer `key` as `doc_id`, its `fingerprint`, and its group's minimum key as `component_id`.

    Fingerprints within Hamming distance `max_distance` are grouped transitively. Texts without words form one group.
    Duplicate rows are preserved. A row with a null key creates no edges and is only assigned to a group that
    contains its exact fingerprint, if there is one. Other columns are ignored.
    """
    texts = docs.select(col(key).cast("long").alias("doc_id"), col(text).alias("text"))
    fingerprints = stored(with_fingerprint(texts, "text", shingle_words).drop("text"))
    nodes = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("rows"))
        .dropna()
    )
    components = connected_components(
        find_spanning_edges(nodes, max_distance, page_size)
    )
    # Most documents are singletons and can be left out of the lookup table.
    group_lookup = (
        nodes.join(components, "node", "left")
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select("fingerprint", coalesce("component", "node").alias("least"))
    )
    labelled = lookup_join(
        fingerprints, group_lookup, ["fingerprint"], ["doc_id"], "left"
    )
    return labelled.select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the row with the minimum key in each group from `find_near_duplicate_groups`, with all its columns.

    If several rows share that key, one that belongs to the group is kept, chosen independently of row order. Rows
    with a null key cannot be identified and are all kept.
    """
    canonical_fingerprint = F.min(
        when(col("doc_id") == col("component_id"), col("fingerprint"))
    )
    affected_ids = materialize(
        find_near_duplicate_groups(docs, key, text, shingle_words, max_distance)
        .dropna()
        .groupBy("doc_id")
        .agg(canonical_fingerprint.alias("leading"), count("*").alias("rows"))
        .filter(col("leading").isNull() | (col("rows") > 1))
    )
    unaffected = exclude_ids(docs, key, affected_ids.select("doc_id"))
    duplicate_keys = affected_ids.dropna().select("doc_id", "leading")
    if duplicate_keys.isEmpty():
        return unaffected
    packed = docs.select(
        col(key).cast("long").alias("doc_id"),
        col(text).alias("text"),
        struct("*").alias("row"),
    )
    candidates = with_fingerprint(
        lookup_join(packed, duplicate_keys, ["doc_id"], ["text"]), "text", shingle_words
    )
    canonical_rows = candidates.filter(col("fingerprint") == col("leading")).select(
        "doc_id", "row"
    )
    return unaffected.union(
        first_per_key(canonical_rows, ["doc_id"], [to_json("row")]).select("row.*")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, text_offsets = split_on_whitespace(pc.ascii_lower(texts))
    joined = pc.binary_join(
        to_list_array(words.cast(pa.binary()), np.array([0, len(words)])), b" "
    )[0].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.diff(text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    row_idx = row_indices(lengths_to_offsets(n_shingles))
    starts = concat_ranges(text_offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, text_offsets[1:][row_idx])
    spans = map(
        slice, memoryview(word_starts[starts]), memoryview(word_starts[ends] - 1)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)),
        "<u8",
        len(starts),
    )

    # Deriving bit counts from a histogram of each byte takes an eighth of the work of counting bits directly.
    fingerprints = np.empty((len(texts), 8), np.uint8)
    bin_offsets = row_idx * 256
    for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(bin_offsets + byte_values, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
        )
        fingerprints[:, [byte_idx]] = np.packbits(
            2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
        )
    return fingerprints.view("<i8").ravel()
