"""Test the conditional random field against brute-force enumeration, and its accuracy on held-out texts."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from changeflow.llm.crf import LANE_WORDS, forward_backward
from changeflow.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def training(spark):
    languages = list(SYLLABLES) * 30
    texts = [
        generate_prose(seed, 40, language) for seed, language in enumerate(languages)
    ]
    return make_documents_df(
        spark,
        [*texts, None, "12 !", "unlabelled"],
        lang=[*languages, "aa", "digits", None],
    )


@pytest.fixture(scope="module")
def model(training):
    return train_language_model(training, docs_per_language=20)


@pytest.mark.parametrize("lane_words", [1, 2, LANE_WORDS])
def test_forward_backward_matches_brute_force_enumeration(lane_words):
    rng = np.random.default_rng(0)
    potentials = rng.random((3, 10))
    transitions = rng.random((3, 3))
    chain_offsets = np.array([0, 1, 6, 10])
    expected_marginals = np.zeros((3, 10))
    expected_transition_counts = np.zeros((3, 3))
    for start, end in pairwise(chain_offsets):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = potentials[paths, positions].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            expected_marginals[path, positions] += probability
            np.add.at(expected_transition_counts, (path[:-1], path[1:]), probability)
    marginals, transition_counts = forward_backward(
        potentials, transitions, chain_offsets, lane_words
    )
    assert marginals == pytest.approx(expected_marginals)
    assert transition_counts == pytest.approx(expected_transition_counts)


@pytest.mark.parametrize("telling", [0, 700, 1499])
def test_evidence_from_one_informative_word_propagates_along_entire_chain(telling):
    potentials = np.ones((2, 1500), np.float32)
    switch_prob = 2.0**-10
    potentials[1, telling] = 0
    transitions = np.array(
        [[1 - switch_prob, switch_prob], [switch_prob, 1 - switch_prob]], np.float32
    )
    marginals, _ = forward_backward(potentials, transitions, np.array([0, 1500]))
    distances = np.abs(np.arange(1500) - telling)
    assert marginals[0] == pytest.approx(
        0.5 + 0.5 * (1 - 2 * switch_prob) ** distances, abs=1e-5
    )


def test_chunked_forward_backward_matches_single_pass_on_long_chains():
    rng = np.random.default_rng(1)
    potentials = rng.random((4, 3000), np.float32)
    chain_offsets = np.array([0, 256, 513, 514, 3000])
    transitions = 50 * np.eye(4, dtype=np.float32) + rng.random((4, 4), np.float32)
    chunked, single_pass = (
        forward_backward(potentials, transitions, chain_offsets, lane_words)
        for lane_words in (LANE_WORDS, 3000)
    )
    for actual, expected in zip(chunked, single_pass):
        np.testing.assert_allclose(actual, expected, rtol=1e-5)


def test_predicts_language_of_held_out_texts(spark, model):
    languages = list(SYLLABLES) * 40
    texts = [
        generate_prose(seed, 5, language)
        for seed, language in enumerate(languages, 500)
    ]
    rows = collect_sorted_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert model.languages == list(SYLLABLES)
    assert [row["lang_pred"] for row in rows] == languages
    assert all(0.5 < row["score"] <= 1 for row in rows)


def test_code_switched_text_gets_span_and_document_labels(spark, model):
    aa_text = generate_prose(700, 5000, "aa")
    bb_text = generate_prose(701, 15_000, "bb")
    (row,) = collect_sorted_by_id(
        identify_languages(
            make_documents_df(spark, [f"😀 {aa_text}. {bb_text}!"]), model
        )
    )
    boundary = 2 + len(aa_text)
    spans = [tuple(span.values()) for span in row["spans"]]
    assert spans == [
        ("aa", 2, boundary),
        ("bb", boundary + 2, boundary + 2 + len(bb_text)),
    ]
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(0.75, abs=0.01))


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = collect_sorted_by_id(
        identify_languages(
            make_documents_df(
                spark, [None, "", "12 ?! ² \u0301", "7x", "漢", "k" * 200_000]
            ),
            model,
        )
    )
    assert [(row["lang_pred"], row["score"], row["spans"]) for row in rows[:3]] == [
        ("und", 0.0, [])
    ] * 3
    assert all(
        row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1 for row in rows[3:]
    )


def test_model_is_independent_of_partitioning(training, model):
    assert (
        train_language_model(training.repartition(5), docs_per_language=20).weights
        == model.weights
    ).all()


@pytest.mark.parametrize(
    "condition, expected", [("false", "und"), ("lang = 'cc'", "cc")]
)
def test_training_with_zero_or_one_language(spark, training, condition, expected):
    model = train_language_model(training.filter(condition))
    assert (
        collect_sorted_by_id(
            identify_languages(make_documents_df(spark, ["kari"]), model)
        )[0]["lang_pred"]
        == expected
    )
