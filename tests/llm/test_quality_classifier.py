"""Test the quality classifier against the published FTRL-Proximal update rule, and its accuracy on held-out texts."""

from __future__ import annotations

import math

import numpy as np
import pytest

from changeflow.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
)


def make_labelled_df(spark, seeds: range):
    """Build a labelled DataFrame of prose and two kinds of synthetic low-quality text."""
    transforms = [
        str,
        str,
        str,
        lambda text: text.replace(" ", " ### "),
        lambda text: f"{text.split()[0]} " * 60,
    ]
    texts = [transforms[seed % 5](generate_prose(seed, 60)) for seed in seeds]
    return make_documents_df(
        spark, texts, quality=[int(seed % 5 < 3) for seed in seeds]
    )


@pytest.fixture(scope="module")
def weights(spark):
    docs = make_labelled_df(spark, range(300))
    return train_quality_model(
        docs, docs, training=TrainingConfig(examples_per_shard=100)
    )


def test_predicts_labels_of_held_out_texts(spark, weights):
    rows = collect_sorted_by_id(
        score_quality(make_labelled_df(spark, range(1000, 1200)), weights)
    )
    assert [row["predicted"] for row in rows] == [row["quality"] for row in rows]


def test_scores_every_document_without_truncation(spark, weights):
    text_with_noisy_suffix = generate_prose(1, 3000) + generate_prose(
        2, 30_000
    ).replace(" ", " ### ")
    rows = collect_sorted_by_id(
        score_quality(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, text_with_noisy_suffix]),
            weights,
        )
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert rows[0]["score"] == rows[1]["score"]
    assert rows[-1]["predicted"] == 0


def test_model_is_independent_of_partitioning_and_duplicate_rows(spark, weights):
    docs = make_labelled_df(spark, range(300))
    docs = docs.union(docs).repartition(5)
    assert np.allclose(
        train_quality_model(
            docs, docs, training=TrainingConfig(examples_per_shard=100)
        ),
        weights,
    )


def test_single_feature_weight_matches_ftrl_update_rule(spark):
    config = TrainingConfig(epochs=2, min_updates=6)
    docs = make_documents_df(spark, [None], quality=[1])
    z = n = weight = 0.0
    for _ in range(6):
        gradient = 1 / (1 + math.exp(-weight)) - 1
        z += (
            gradient
            - (math.sqrt(n + gradient**2) - math.sqrt(n)) / config.alpha * weight
        )
        n += gradient**2
        weight = -(z + config.l1) / (
            (config.beta + math.sqrt(n)) / config.alpha + config.l2
        )
    trained_weights = train_quality_model(docs, docs, training=config)
    assert trained_weights[trained_weights != 0].tolist() == pytest.approx([weight])


def test_scores_are_one_half_without_valid_labels(spark):
    docs = make_documents_df(spark, ["a", "b", "c"], [1, 2, None], quality=[None, 7, 0])
    assert [
        row["score"]
        for row in collect_sorted_by_id(
            score_quality(docs, train_quality_model(docs, docs))
        )
    ] == [0.5] * 3
