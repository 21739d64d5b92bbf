"""A linear-chain conditional random field for word-level language identification (Lafferty et al., ICML 2001)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from changeflow.llm.arrays import (
    GOLDEN_RATIO_64,
    IntMap,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
)
from changeflow.llm.words import Tokens, tokenize

FEATURE_BITS = 17
AFFIX_LENGTHS = (1, 2, 3, 4)
NGRAM_LENGTHS = (1, 2, 3)

# Message passing is vectorized over lanes that start this many words apart. Affects speed only, not results.
LANE_WORDS = 256

# Relative tolerance for treating two messages as equal, roughly the rounding error of a stored message.
_CONVERGENCE_TOLERANCE = 1e-6

# To enter a language's lexicon, a word needs this many occurrences in that language's sample, and at least
# this fraction of its highest relative frequency in any language.
_LEXICON_MIN_COUNT = 3
_LEXICON_MIN_SHARE = 0.25

_TRAINING_STEPS = 100
_CHAINS_PER_LANGUAGE = 16
_RUNS_PER_CHAIN = 4
_SWITCH_PROBABILITY = 0.5
_LEARNING_RATE = 0.5
_L2 = 0.01


@dataclass
class LanguageModel:
    """A CRF with emission `weights` (language by hashed feature) and `transitions` scores (from row to column).

    `lexicon` maps a word's hash to an ID for the set of languages whose lexicons contain it.
    """

    languages: list[str]
    lexicon: IntMap
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the marginal probability of each language (row) for each word (column), given its whole text.

        Features are computed once per distinct word.
        """
        word_codes, unique_hashes = pd.factorize(tokens.hashes)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[word_codes] = np.arange(len(word_codes))
        potentials = self.potentials(
            self.features(tokens, unique_indices),
            _feature_values(tokens, unique_indices),
        )
        text_offsets = np.unique(tokens.offsets)
        return forward_backward(
            potentials.take(word_codes, axis=1), np.exp(self.transitions), text_offsets
        )[0]

    def features(
        self, tokens: Tokens, word_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the selected words' hashed feature IDs and per-word offsets for each feature type."""
        lengths = (tokens.ends - tokens.starts)[word_indices]
        code_points = tokens.points[concat_ranges(tokens.starts[word_indices], lengths)]
        word_offsets = lengths_to_offsets(lengths)
        unit_offsets = np.arange(len(word_indices) + 1)
        yield _slots(
            self.lexicon.get((tokens.hashes[word_indices] >> 1).view(np.int64)).astype(
                np.uint64
            ),
            1,
        ), unit_offsets

        # Hash of the `length`-character n-gram ending at each position, truncated at the start of the word.
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for length in range(1, max(*AFFIX_LENGTHS, *NGRAM_LENGTHS) + 1):
            ngram_hashes = np.roll(ngram_hashes, 1)
            ngram_hashes[word_offsets[:-1]] = length
            ngram_hashes = ngram_hashes * GOLDEN_RATIO_64 + code_points
            if length in NGRAM_LENGTHS:
                yield _slots(ngram_hashes, 2), word_offsets
            if length in AFFIX_LENGTHS:
                yield _slots(
                    ngram_hashes[word_offsets[:-1] + np.minimum(lengths, length) - 1], 3
                ), unit_offsets
                yield _slots(ngram_hashes[word_offsets[1:] - 1], 4), unit_offsets

    def potentials(
        self,
        features: Iterable[tuple[np.ndarray, np.ndarray]],
        feature_values: np.ndarray,
    ) -> np.ndarray:
        """Return each language's exponentiated score for each word, scaled so that the word's maximum is 1."""
        scores = np.zeros((len(self.languages), len(feature_values)), np.float32)
        for feature_ids, offsets in features:
            for row, weights in zip(scores, self.weights):
                active_weights = weights.take(feature_ids)
                row += (
                    active_weights
                    if len(active_weights) == len(row)
                    else np.add.reduceat(active_weights, offsets[:-1])
                )
        scores *= feature_values
        return np.exp(scores - scores.max(axis=0))


def fit(runs: pa.Array, labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Maximize the conditional likelihood with AdaGrad on code-switched chains built from monolingual text runs.

    `labels` holds each run's language index and must be sorted ascending. Every run must contain at least one word.
    """
    tokens = tokenize(runs, numbers=False)
    n_languages = len(languages)
    lexicon = _build_lexicon(
        tokens.hashes, labels[row_indices(tokens.offsets)], n_languages
    )
    model = LanguageModel(
        languages,
        lexicon,
        *(
            np.zeros((n_languages, n), np.float32)
            for n in (1 << FEATURE_BITS, n_languages)
        ),
    )
    weight_sq_grads = np.full_like(model.weights, 0.1)
    transition_sq_grads = np.full_like(model.transitions, 0.1)
    language_offsets = np.searchsorted(labels, np.arange(n_languages + 1))
    rng = np.random.default_rng(0)

    for _ in range(_TRAINING_STEPS if n_languages > 1 else 0):
        run_indices = _sample_code_switched_chains(language_offsets, rng)
        run_lengths = np.diff(tokens.offsets)[run_indices]
        word_indices = concat_ranges(tokens.offsets[run_indices], run_lengths)
        chain_offsets = lengths_to_offsets(run_lengths)[::_RUNS_PER_CHAIN]
        targets = np.eye(n_languages, dtype=np.float32)[
            :, np.repeat(labels[run_indices], run_lengths)
        ]
        features, feature_values = list(
            model.features(tokens, word_indices)
        ), _feature_values(tokens, word_indices)
        marginals, expected_transitions = forward_backward(
            model.potentials(features, feature_values),
            np.exp(model.transitions),
            chain_offsets,
        )

        feature_codes, feature_ids = pd.factorize(
            np.concatenate([feature_ids for feature_ids, _ in features])
        )
        word_positions = np.concatenate(
            [row_indices(offsets) for _, offsets in features]
        )
        gradient = np.array(
            [
                np.bincount(feature_codes, error[word_positions])
                for error in (marginals - targets) * feature_values
            ]
        )
        gradient += _L2 * model.weights[:, feature_ids]
        weight_sq_grads[:, feature_ids] += gradient**2
        model.weights[:, feature_ids] -= (
            _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[:, feature_ids])
        )

        next_positions = np.delete(np.arange(len(word_indices)), chain_offsets[:-1])
        gradient = (
            expected_transitions
            - targets[:, next_positions - 1] @ targets[:, next_positions].T
        )
        transition_sq_grads += gradient**2
        model.transitions -= _LEARNING_RATE * gradient / np.sqrt(transition_sq_grads)
    return model


def forward_backward(
    potentials: np.ndarray,
    transitions: np.ndarray,
    chain_offsets: np.ndarray,
    lane_words: int = LANE_WORDS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word marginals and expected transition counts for non-empty chains of any length.

    `potentials` (label by word) and `transitions` (label by label) are exponentiated scores.
    """
    forward = potentials * _forward_messages(
        potentials, transitions, chain_offsets, lane_words
    )
    backward = _forward_messages(
        potentials[:, ::-1].copy(),
        transitions.T,
        chain_offsets[-1] - chain_offsets[::-1],
        lane_words,
    )[:, ::-1]

    prev_scores = forward[:, :-1]
    next_scores = potentials[:, 1:] * backward[:, 1:]
    next_scores /= ((transitions.T @ prev_scores) * next_scores).sum(axis=0)
    next_scores[:, chain_offsets[1:-1] - 1] = 0
    expected_transitions = transitions * (prev_scores @ next_scores.T)

    forward *= backward
    return forward / forward.sum(axis=0), expected_transitions


def _forward_messages(
    potentials: np.ndarray,
    transitions: np.ndarray,
    chain_offsets: np.ndarray,
    lane_words: int,
) -> np.ndarray:
    """Compute the forward message to each word from the preceding words in its chain, up to a scale factor.

    All lanes advance in lockstep, each initialized as if it were the start of a chain. A lane continues into the
    next one and overwrites its messages until they match within tolerance, which usually takes a few words.
    """
    lane_counts = -(np.diff(chain_offsets) // -lane_words)
    positions = (
        np.repeat(chain_offsets[:-1], lane_counts)
        + concat_ranges(0, lane_counts) * lane_words
    )
    ends = np.repeat(chain_offsets[1:], lane_counts)
    messages = np.ones_like(potentials)
    lane_messages = np.ones((len(transitions), len(positions)))
    for step in count(1):
        lane_messages = transitions.T @ (
            lane_messages * potentials.take(positions, axis=1)
        )
        lane_messages /= lane_messages.sum(axis=0)
        positions += 1
        active = positions < ends
        if step > lane_words:
            stored_messages = messages.take(positions, axis=1, mode="clip")
            active &= (
                np.abs(lane_messages - stored_messages)
                > _CONVERGENCE_TOLERANCE * lane_messages
            ).any(axis=0)
        if not active.any():
            return messages
        positions = positions[active]
        ends = ends[active]
        lane_messages = lane_messages.compress(active, axis=1)
        messages[:, positions] = lane_messages


def _slots(hashes: np.ndarray, feature_type: int) -> np.ndarray:
    return (
        (hashes * GOLDEN_RATIO_64 + np.uint64(feature_type)) * GOLDEN_RATIO_64
        >> 64 - FEATURE_BITS
    ).view(np.int64)


def _feature_values(tokens: Tokens, word_indices: np.ndarray) -> np.ndarray:
    """Return 1 / sqrt(length) for each word, to compensate for longer words having more features."""
    return (tokens.ends - tokens.starts)[word_indices].astype(np.float32) ** -0.5


def _build_lexicon(hashes: np.ndarray, labels: np.ndarray, n_languages: int) -> IntMap:
    counts_df = (
        pd.DataFrame({"word": (hashes >> 1).view(np.int64), "label": labels})
        .value_counts()
        .reset_index()
    )
    counts_df["rate"] = (
        counts_df["count"]
        / np.bincount(labels, minlength=n_languages)[counts_df["label"]]
    )
    meets_min_share = counts_df["rate"] >= _LEXICON_MIN_SHARE * counts_df.groupby(
        "word"
    )["rate"].transform("max")
    label_sets = (
        counts_df[meets_min_share & (counts_df["count"] >= _LEXICON_MIN_COUNT)]
        .groupby("word")["label"]
        .agg(frozenset)
    )
    return IntMap(dict(zip(label_sets.index, pd.factorize(label_sets)[0])))


def _sample_code_switched_chains(
    language_offsets: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample run indices for a batch of chains. A chain's language may be resampled after each run."""
    n_languages = len(language_offsets) - 1
    labels = rng.integers(
        n_languages, size=(_RUNS_PER_CHAIN, _CHAINS_PER_LANGUAGE * n_languages)
    )
    for i in range(1, _RUNS_PER_CHAIN):
        labels[i] = np.where(
            rng.random(labels.shape[1]) < _SWITCH_PROBABILITY, labels[i], labels[i - 1]
        )
    return rng.integers(
        language_offsets[labels], language_offsets[labels + 1]
    ).T.ravel()
