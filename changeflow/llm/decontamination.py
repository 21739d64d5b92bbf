"""Detect exact and edited copies of benchmark items in training documents using seed-and-extend alignment.

1. The first pass computes the corpus frequency of every word in the benchmark.
2. An item's seeds are its n-grams with low probability under those frequencies, regardless of how many items share
   them. Counting the n-grams directly would not work, because a heavily leaked item would then look common.
3. The second pass extracts candidate passages around seed hits. Only these are joined to the items, on seed hash.
4. Word-level Smith-Waterman alignment scores an item against each passage window with at least two of its seeds.

Documents are never shuffled. Both passes prefilter hashes with a Bloom filter of bounded size for any benchmark.
Items with identical words are deduplicated first, so they are seeded and aligned once, however many ids they have.
A span shared by different items is located once for all of them, and `align_deduplicated` avoids repeated alignments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    posexplode,
    product,
    row_number,
    shiftright,
    size,
    struct,
    xxhash64,
)

from changeflow.llm.alignment import MATCH, align_deduplicated
from changeflow.llm.arrays import (
    to_list_array,
    from_list_array,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from changeflow.llm.selection import exclude_ids
from changeflow.llm.tasks import (
    Columns,
    with_computed_columns,
    map_slices,
    stored,
    text_or_empty,
)
from changeflow.llm.words import tokenize
from changeflow.plans.skew import lookup_join

# Minimum number of nearby seed hits required to align an item.
_MIN_HITS = 2

# Each item keeps this many of its rarest n-grams, and of its least shared ones, as seeds even if they are common.
_MIN_SEEDS = 8

# Smoothing term added to the total word count, so that not every word looks common in a tiny corpus.
_PRIOR_WORDS = 100_000

# The Bloom filter has one 64-bit block per hash up to this cap; further hashes only raise the false positive rate.
_MAX_BLOOM_BLOCKS = 1 << 21
_BLOOM_SHIFTS = (40, 46, 52, 58)

_ALIGNED_WORDS = 1 << 16

_MATCH_COLUMNS = ("item_id", "score", "first_word", "n_words")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for selecting seeds and accepting matches.

    A seed has `seed_words` words and a probability of at most `max_chance`. Seeds up to `reach` words apart form one
    passage, padded by `reach` words on each side. A matching word scores 2 and any edit scores -1.
    A match must reach `min_share` of its item's maximum score, and at least the score of `min_words` matching words
    (or of the whole item, if shorter). The score of `sure_words` matching words is always sufficient.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    reach: int = 32
    min_share: float = 0.5
    min_words: int = 8
    sure_words: int = 13


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per document passage that matches one of `items`, which must have `item_id` and `text` columns.

    Each row has the document's integer `key` as `doc_id`, the `item_id`, the `score` as a fraction of the item's
    maximum score, and the match's `first_word` (zero-based) and `n_words`. Case, punctuation and whitespace are ignored.

    Null texts, empty texts and items no longer than a seed never match. Duplicate rows in either input count once,
    and null ids are reported as null. Other columns are ignored. If either input is empty, so is the result.
    """
    item_ids = _tokenize_items(items, config).select("item", "item_id").distinct()
    matches = _copies(docs, items, key, text, config).drop("item_id")
    return lookup_join(matches, item_ids, ["item"], ["doc_id", "first_word"]).select(
        "doc_id", *_MATCH_COLUMNS
    )


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, match count `n_copies`, and the columns of its best match.

    Ties are broken by the smallest `item_id`, then the earliest position. Rows with the same key get the same
    result, and all null keys are treated as one key.
    """
    best_match = min_by(
        struct(*_MATCH_COLUMNS), struct(-col("score"), "item_id", "first_word")
    ).alias("best")
    matches = _copies(docs, items, key, text, config)
    matches_by_doc = matches.groupBy(array("doc_id").alias("key")).agg(
        F.sum("n_ids").alias("n_copies"), best_match
    )
    keys = docs.select(array(col(key).cast("long")).alias("key"))
    return lookup_join(keys, matches_by_doc, ["key"], ["key"], "left").select(
        col("key")[0].alias("doc_id"),
        col("best").isNotNull().alias("contaminated"),
        coalesce("n_copies", lit(0)).alias("n_copies"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop rows whose key is reported by `find_contamination`. All columns and all rows with a null key are kept."""
    return exclude_ids(
        docs, key, _copies(docs, items, key, text, config).select("doc_id").distinct()
    )


def _copies(
    docs: DataFrame, items: DataFrame, key: str, text: str, config: MatchConfig
) -> DataFrame:
    """Return the matches of each deduplicated item, with its content hash `item`, smallest `item_id` and id count."""
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    unique_items = stored(
        _tokenize_items(items, config)
        .groupBy("item", "item_words", "ngrams")
        .agg(F.min("item_id").alias("item_id"), count("*").alias("n_ids"))
    )
    seeds = _select_rare_seeds(
        unique_items, _word_frequencies(texts, unique_items), config
    )
    passages = stored(
        _find_candidate_passages(texts, seeds, config).dropDuplicates(["passage"])
    )
    pairs = passages.join(_windows(passages, seeds, config), "passage").select(
        "doc_id",
        "item",
        (col("offset") + col("start")).alias("offset"),
        F.slice("words", col("start") + 1, col("end") - col("start")).alias("words"),
    )
    pairs = lookup_join(
        pairs, unique_items.drop("ngrams"), ["item"], ["doc_id", "offset"]
    )

    max_score = MATCH * col("item_length")
    min_score = least(
        max_score, greatest(max_score * config.min_share, lit(MATCH * config.min_words))
    )
    return (
        _aligned(pairs)
        .filter(col("points") >= least(min_score, lit(MATCH * config.sure_words)))
        .withColumn("score", col("points") / max_score)
        .select("doc_id", "item", "n_ids", *_MATCH_COLUMNS)
    )


def _tokenize_items(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each distinct item with its word hashes, its n-gram hashes and a content hash as `item`."""

    def tokenize_batch(texts: pa.Array) -> Columns:
        tokens = tokenize(texts)
        ngrams, starts = ngram_hashes(tokens.hashes, tokens.offsets, config.seed_words)
        return {
            "item_words": to_list_array(tokens.hashes.view(np.int64), tokens.offsets),
            "ngrams": to_list_array(
                ngrams.view(np.int64), np.searchsorted(starts, tokens.offsets)
            ),
        }

    item_texts = items.select("item_id", text_or_empty("text").alias("text"))
    tokenized = with_computed_columns(
        item_texts,
        col("text"),
        tokenize_batch,
        "item_words array<long>, ngrams array<long>",
    ).drop("text")
    return (
        tokenized.filter(size("ngrams") >= _MIN_HITS)
        .distinct()
        .withColumn("item", xxhash64("item_words"))
    )


def _word_frequencies(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return the relative corpus frequency (`share`) of each `word` in the items, omitting words that never occur."""
    bloom_filter = _build_bloom_filter(items.select(explode("item_words")))

    def count_words(batch: pa.RecordBatch) -> Columns:
        hashes = tokenize(batch["text"]).hashes
        words, counts = np.unique(
            hashes[_probe_bloom_filter(bloom_filter.value, hashes)], return_counts=True
        )
        # A sentinel row with a null word holds the total word count.
        return {
            "word": pa.array([None, *words.view(np.int64).tolist()]),
            "uses": np.insert(counts, 0, len(hashes)),
        }

    partial_counts = map_slices(
        texts.select("text"), "text", count_words, "word long, uses long"
    )
    counts = stored(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    total = counts.filter(col("word").isNull()).agg(F.sum("uses")).first()[0] or 0
    return counts.dropna().select(
        "word", (col("uses") / (total + _PRIOR_WORDS)).alias("share")
    )


def _select_rare_seeds(
    items: DataFrame, word_frequencies: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select the seed n-grams of each item and return them as (`seed`, `item`) pairs."""
    item_ngrams = (
        items.select("item", "item_words", posexplode("ngrams").alias("start", "seed"))
        .select(
            "item",
            "seed",
            F.slice("item_words", col("start") + 1, config.seed_words).alias("words"),
        )
        .distinct()
    )
    ngram_words = (
        item_ngrams.groupBy("seed", "words")
        .count()
        .select("seed", "count", explode("words").alias("word"))
    )
    ngram_probs = (
        lookup_join(ngram_words, word_frequencies, ["word"], ["seed"], "left")
        .groupBy("seed", "count")
        .agg(product(coalesce("share", lit(0.0))).alias("chance"))
    )
    # An n-gram with a word missing from the corpus can never match, so it must not displace another seed.
    candidates = lookup_join(
        item_ngrams.drop("words"),
        ngram_probs.filter(col("chance") > 0),
        ["seed"],
        ["item"],
    )
    # The second ordering lets a question of common words keep its own seeds next to a rare passage many items share.
    orderings = [("chance", "seed"), ("count", "chance", "seed")]
    rank = least(
        *(
            row_number().over(Window.partitionBy("item").orderBy(*sort_cols))
            for sort_cols in orderings
        )
    )
    is_rare = col("chance") <= config.max_chance
    return stored(
        candidates.withColumn("rank", rank)
        .filter(is_rare | (col("rank") <= _MIN_SEEDS))
        .select("seed", "item")
    )


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, config: MatchConfig
) -> DataFrame:
    """Extract a passage around each cluster of seed hits, with its `words`, `seeds` and seed positions (`places`)."""
    bloom_filter = _build_bloom_filter(seeds.select("seed"))
    max_gap = config.reach

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        tokens = tokenize(batch["text"])
        ngrams, positions = ngram_hashes(
            tokens.hashes, tokens.offsets, config.seed_words
        )
        hit_indices = _probe_bloom_filter(bloom_filter.value, ngrams)
        ngrams = ngrams[hit_indices]
        positions = positions[hit_indices]
        doc_indices = np.searchsorted(tokens.offsets, positions, "right") - 1

        first_hits = np.flatnonzero(
            (np.diff(positions, prepend=0) > max_gap)
            | (np.diff(doc_indices, prepend=-1) > 0)
        )
        n_hits = np.diff(first_hits, append=len(positions))
        first_hits = first_hits[n_hits >= _MIN_HITS]
        n_hits = n_hits[n_hits >= _MIN_HITS]
        doc_indices = doc_indices[first_hits]
        starts = np.maximum(
            positions[first_hits] - max_gap, tokens.offsets[doc_indices]
        )
        ends = np.minimum(
            positions[first_hits + n_hits - 1] + config.seed_words + max_gap,
            tokens.offsets[doc_indices + 1],
        )
        hits = concat_ranges(first_hits, n_hits)
        hit_offsets = lengths_to_offsets(n_hits)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "offset": starts - tokens.offsets[doc_indices],
            "words": to_list_array(
                tokens.hashes.view(np.int64)[concat_ranges(starts, ends - starts)],
                lengths_to_offsets(ends - starts),
            ),
            "seeds": to_list_array(ngrams.view(np.int64)[hits], hit_offsets),
            "places": to_list_array(
                positions[hits] - np.repeat(starts, n_hits), hit_offsets
            ),
        }

    schema = "doc_id long, offset long, words array<long>, seeds array<long>, places array<int>"
    passages = map_slices(texts, "text", extract_passages, schema)
    return passages.withColumn(
        "passage", struct("doc_id", "offset", xxhash64("words").alias("content"))
    )


def _windows(passages: DataFrame, seeds: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the `start` and `end` of the alignment window around each cluster of an `item`'s seeds in a `passage`.

    For a page that quotes a whole benchmark, cost then scales with total item length, not item count times page length.
    Seeds with the same item set are merged into spans first, so a shared span costs each item one row, not one per seed.
    """
    # `item` values are hashes, so their XOR is a hash of the item set.
    item_sets = stored(seeds.groupBy("seed").agg(bit_xor("item").alias("family")))
    set_members = (
        lookup_join(seeds, item_sets, ["seed"], ["item"])
        .select("family", "item")
        .distinct()
    )
    hits = passages.select(
        "passage", inline(arrays_zip("seeds", "places")).alias("seed", "first")
    )
    hits = hits.withColumns({"last": col("first"), "hits": lit(1)})
    max_gap = config.reach
    spans = _merge_spans(
        lookup_join(hits, item_sets, ["seed"], ["passage"]), "family", max_gap
    )
    return (
        _merge_spans(
            lookup_join(spans, set_members, ["family"], ["passage"]), "item", max_gap
        )
        .filter(col("hits") >= _MIN_HITS)
        .select(
            "passage",
            "item",
            greatest(col("first") - max_gap, lit(0)).alias("start"),
            (col("last") + config.seed_words + max_gap).alias("end"),
        )
    )


def _merge_spans(spans: DataFrame, owner: str, max_gap: int) -> DataFrame:
    """Merge [`first`, `last`] spans up to `max_gap` apart within each (`passage`, `owner`) group, summing `hits`."""
    window = Window.partitionBy("passage", owner).orderBy("first")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("gap", col("first") - previous_end)
        .withColumn("stretch", count_if(col("gap") > max_gap).over(window))
        .groupBy("passage", owner, "stretch")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("hits").alias("hits"),
        )
        .drop("stretch")
    )


def _aligned(pairs: DataFrame) -> DataFrame:
    passthrough_schema = pairs.select("doc_id", "item", "item_id", "n_ids").schema

    def align_batch(batch: pa.RecordBatch) -> Columns:
        item_words, item_offsets = from_list_array(batch["item_words"])
        scores, starts, ends = align_deduplicated(
            *from_list_array(batch["words"]), item_words, item_offsets
        )
        return {
            **{name: batch[name] for name in passthrough_schema.names},
            "item_length": np.diff(item_offsets),
            "points": scores,
            "first_word": batch["offset"].to_numpy() + starts,
            "n_words": ends - starts,
        }

    schema = f"{passthrough_schema.toDDL()}, item_length long, points long, first_word long, n_words long"
    return map_slices(pairs, "words", align_batch, schema, _ALIGNED_WORDS)


def _build_bloom_filter(hashes: DataFrame) -> Broadcast[np.ndarray]:
    """Broadcast a blocked Bloom filter (at most 16 MB), built on the executors from the only column of `hashes`."""
    hash_col = col(hashes.columns[0])
    n_distinct = hashes.agg(approx_count_distinct(hash_col)).first()[0]
    blocks = np.zeros(min(1 << n_distinct.bit_length(), _MAX_BLOOM_BLOCKS), np.int64)
    bit = explode(
        array(*(shiftright(hash_col, shift).bitwiseAND(63) for shift in _BLOOM_SHIFTS))
    )
    nonzero_blocks = (
        hashes.select(
            hash_col.bitwiseAND(len(blocks) - 1).alias("block"), bit.alias("bit")
        )
        .groupBy("block")
        .agg(bit_or(expr("shiftleft(1L, int(bit))")).alias("bits"))
        .toArrow()
    )
    blocks[nonzero_blocks["block"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    blocks = bloom_filter.take(hashes.view(np.int64) & len(bloom_filter) - 1)
    indices = np.flatnonzero(blocks >> (hashes >> _BLOOM_SHIFTS[0] & 63) & 1)
    for shift in _BLOOM_SHIFTS[1:]:
        indices = indices[blocks[indices] >> (hashes[indices] >> shift & 63) & 1 == 1]
    return indices
