"""Logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al., KDD 2013).

Each shard of the training sample runs the online updates in a task, and the shards' accumulators are averaged
after each epoch. The model has a fixed size, so it is broadcast and scoring is one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from changeflow.llm.arrays import ngram_hashes, row_indices, iter_slices
from changeflow.llm.selection import sample_by_hash
from changeflow.llm.tasks import (
    SLICE_SIZE,
    Columns,
    with_computed_columns,
    prepare_workers,
    stored,
    text_or_empty,
)
from changeflow.llm.words import tokenize
from changeflow.plans.skew import lookup_join

FEATURE_BITS = 20

# Two features are reserved outside the n-gram hash range: the bias, and a placeholder for immediately repeated words.
_BIAS, _ECHO, FEATURES = range(1 << FEATURE_BITS, (1 << FEATURE_BITS) + 3)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_examples` caps the sample, which is selected by hashing the labelled keys.

    Training runs for `epochs` epochs, with extra passes as needed for each shard to reach `min_updates` updates.
    `alpha` and `beta` control the per-feature learning rate, and `l1` and `l2` control regularisation.
    """

    max_examples: int = 16_000
    examples_per_shard: int = 1_000
    epochs: int = 2
    min_updates: int = 4_000
    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised cumulative loss, given the FTRL accumulators."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> np.ndarray:
    """Train on the full text of the documents labelled 0 or 1 in `labels`, and return the feature weights.

    Labels that are null, have any other value or have a null key are ignored. Null text is treated as empty.
    Examples are deduplicated by text and label. With no examples, all weights are 0. The result is independent of
    row order.
    """
    non_null_labels = labels.select(
        col(key).alias("key"), col(label).cast("double").alias("label")
    ).dropna()
    sample = sample_by_hash(
        non_null_labels.filter(col("label").isin(0, 1)).distinct(),
        "key",
        training.max_examples,
    )
    texts = docs.select(col(key).alias("key"), text_or_empty(text).alias("text"))
    examples = (
        lookup_join(texts, sample, ["key"], ["text"]).select("text", "label").distinct()
    )
    examples = stored(examples.withColumn("order", xxhash64("text", "label")))

    spark = docs.sparkSession
    n_examples = examples.count()
    prepare_workers(spark)
    n_shards = math.ceil(n_examples / training.examples_per_shard)
    accumulators = np.zeros((2, FEATURES))
    for _ in range(training.epochs if n_examples else 0):
        init_state = spark.sparkContext.broadcast(accumulators)
        deltas = (
            examples.groupBy(pmod("order", lit(n_shards)))
            .applyInArrow(
                _make_shard_trainer(init_state, training),
                "feature long, z float, n float",
            )
            .groupBy("feature")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )
        init_state.destroy()
        accumulators[:, deltas["feature"].to_numpy()] += (
            np.array([deltas["z"], deltas["n"]]) / n_shards
        )
    return training.weights(*accumulators).astype(np.float32)


def score_quality(
    docs: DataFrame, weights: np.ndarray, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add `score`, the probability that the full text has label 1, and `predicted`, 1 if `score >= threshold`.

    Null or empty text is scored by the bias alone, and an untrained model always returns 0.5. Duplicate rows are
    preserved. Existing output columns are overwritten and all other columns are preserved.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> Columns:
        row_idx, features, values = _extract_features(texts)
        return {
            "score": _sigmoid(
                np.bincount(row_idx, broadcast_weights.value.take(features) * values)
            )
        }

    scored = with_computed_columns(docs, text_or_empty(text), score, "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix in COO format as (row indices, feature indices, values), sorted by row.

    Features are unigrams and bigrams of words and symbol sequences. Each value is the square root of the feature's
    relative frequency among the text's n-grams, so each vector has unit L2 norm, excluding the bias.
    """
    tokens = tokenize(texts, symbols=True)
    bigrams, starts = ngram_hashes(tokens.hashes, tokens.offsets, 2)
    row_idx = row_indices(tokens.offsets) << 32
    unigrams, bigrams = (
        (hashes >> 64 - FEATURE_BITS).view(np.int64)
        for hashes in (tokens.hashes, bigrams)
    )
    is_repeat = tokens.hashes[starts] == tokens.hashes[starts + 1]
    bigrams[is_repeat] = unigrams[starts[is_repeat]] = _ECHO
    entries = np.concatenate(
        [
            row_idx | unigrams,
            row_idx[starts] | bigrams,
            np.arange(len(texts)) << 32 | _BIAS,
        ]
    )
    entries, counts = np.unique(entries, return_counts=True)

    row_idx = entries >> 32
    features = entries & (1 << 32) - 1
    values = np.sqrt(counts / np.maximum(2 * np.diff(tokens.offsets) - 1, 1)[row_idx])
    values[features == _BIAS] = 1.0
    return row_idx, features, values


def _make_shard_trainer(
    init_state: Broadcast[np.ndarray], training: TrainingConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that trains on a shard for one epoch and returns the accumulator deltas."""

    def train(shard: pa.Table) -> pa.Table:
        shard, examples = shard.sort_by("order"), []
        for chunk in iter_slices(
            pc.binary_length(shard["text"]).to_numpy(), SLICE_SIZE
        ):
            row_idx, features, values = _extract_features(
                shard["text"][chunk].combine_chunks()
            )
            row_starts = np.flatnonzero(np.diff(row_idx)) + 1
            examples += zip(
                np.split(features, row_starts),
                np.split(values, row_starts),
                shard["label"][chunk].to_pylist(),
            )

        all_z, all_n = accumulators = init_state.value.copy()
        n_passes = math.ceil(training.min_updates / training.epochs / len(examples))
        for features, values, label in examples * n_passes:
            z, n = all_z[features], all_n[features]
            weights = training.weights(z, n)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            all_n[features] = new_n = n + gradient**2
            all_z[features] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / training.alpha * weights
            )
        z, n = (accumulators - init_state.value).astype(np.float32)
        updated_features = np.flatnonzero(z)
        return pa.table(
            {
                "feature": updated_features,
                "z": z[updated_features],
                "n": n[updated_features],
            }
        )

    return train


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
