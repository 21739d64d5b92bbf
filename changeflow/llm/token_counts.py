"""Exact token counts without materializing tokens, using a transducer and a prefix scan over chunk state maps.

Texts are split into fixed-length chunks, ignoring word boundaries. All chunks run through the transducer in
parallel, each from every possible entry state. This gives each chunk a map from entry state to exit state and
token count. Maps compose associatively, so a parallel prefix scan yields the cumulative count after every chunk,
and one very long text is processed as fast as many short ones.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changeflow.llm.arrays import code_points
from changeflow.llm.counting_transducer import (
    START,
    CountingTransducer,
    check_supported,
)
from changeflow.llm.tasks import (
    LazyValue,
    Columns,
    with_computed_columns,
    text_or_empty,
)
from changeflow.llm.vocabularies import read_vocabulary

TOKENIZER = "word_bpe_49k.json"

CHUNK_CHARACTERS = 128

# Runs from different entry states almost always converge within this many characters.
_HEAD_CHARACTERS = 16

_CHUNKS_PER_SCAN = 1 << 14
_MAX_ENTRY_STATES = 48
_SLICE_BYTES = 2_000_000
_UNLISTED = -1


def count_tokens(
    docs: DataFrame, text: str = "text", tokenizer: str = TOKENIZER, limit: int = 2048
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) for each full text.

    Counts match the `tokenizers` library for the `tokenizer` file, excluding BOS and EOS tokens. A special token
    string inside a text counts as one token. Null texts are treated as empty and count 0. Duplicate rows are kept.
    Existing columns with these three names are replaced and all others are preserved. Does not shuffle.
    """
    tokenizer_json = read_vocabulary(tokenizer)
    check_supported(json.loads(tokenizer_json))
    transducer_bc = docs.sparkSession.sparkContext.broadcast(
        LazyValue(CountingTransducer, tokenizer_json)
    )

    def count_batch(texts: pa.Array) -> Columns:
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": count_tokens_per_text(transducer_bc.value.built, texts),
        }

    with_counts = with_computed_columns(
        docs,
        text_or_empty(text),
        count_batch,
        "n_bytes long, n_tokens long",
        _SLICE_BYTES,
    )
    return with_counts.withColumn("over_limit", col("n_tokens") > limit)


def count_tokens_per_text(
    transducer: CountingTransducer,
    texts: pa.Array,
    chunk_length: int = CHUNK_CHARACTERS,
) -> np.ndarray:
    """Count the tokens in each text. Its last chunk is padded with spaces, which terminates its last word."""
    texts = transducer.prepare(texts)
    pad_lengths = chunk_length - pc.utf8_length(texts).to_numpy() % chunk_length
    padding = pc.binary_repeat(pa.scalar(" ", texts.type), pad_lengths)
    codepoints, offsets = code_points(
        pc.binary_join_element_wise(texts, padding, pa.scalar("", texts.type))
    )
    chunks = codepoints.reshape(-1, chunk_length)

    cumulative_counts = np.zeros(len(chunks) + 1, np.int64)
    state = START
    start = 0
    batch_size = _CHUNKS_PER_SCAN
    while start < len(chunks):
        batch = chunks[start : start + batch_size]
        if (maps := _state_maps(transducer, batch, state)) is None:
            batch_size = len(batch) // 2
            continue
        exit_states, (transitions, counts) = maps[0], prefix_scan(*maps[1:])
        cumulative_counts[start + 1 : start + len(batch) + 1] = (
            cumulative_counts[start] + counts[:, 0]
        )
        state = transducer.trim(exit_states[transitions[-1, 0]])
        start = start + len(batch)
    return np.diff(cumulative_counts[offsets // chunk_length])


def prefix_scan(
    transitions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each chunk's state map with all preceding maps in a logarithmic number of vectorized steps.

    From its entry state at index `s`, chunk `i` emits `counts[i, s]` tokens and transitions to the next chunk's
    entry state at index `transitions[i, s]`. In the result, `s` indexes the entry states of the first chunk.
    """
    transitions = transitions.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(transitions):
        prev_transitions = transitions[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], prev_transitions, axis=1
        )
        transitions[stride:] = np.take_along_axis(
            transitions[stride:], prev_transitions, axis=1
        )
        stride *= 2
    return transitions, counts


def _state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Return the last chunk's exit states, and the `transitions` and `counts` of all chunks for `prefix_scan`.

    Each chunk gets a baseline run from the start state, then a run from each exit state of the previous chunk
    until no new state appears. A run that converges with the baseline by the end of the chunk's head reuses its
    result. Returns None if the maps need too many entry states; retrying with fewer chunks resolves this.
    """
    heads = chunks[:, :_HEAD_CHARACTERS]
    bodies = chunks[:, _HEAD_CHARACTERS:]
    chunk_ids = np.arange(len(chunks))
    baseline_entries = np.where(chunk_ids == 0, initial_state, START)
    baseline_mid_states, head_counts = transducer.run(baseline_entries, heads)
    baseline_exits, body_counts = transducer.run(baseline_mid_states, bodies)
    maps = np.stack([baseline_entries, baseline_exits, head_counts + body_counts])[
        :, :, None
    ]
    lookahead = 1

    for _ in range(_MAX_ENTRY_STATES):
        entry_states, exit_states, counts = maps
        matches = exit_states[:-1, :, None] == entry_states[1:, None, :]
        unmatched = ~matches.any(axis=2) & (exit_states[:-1] != _UNLISTED)
        if not unmatched.any():
            return (
                exit_states[-1],
                np.vstack([matches.argmax(axis=2), np.arange(exit_states.shape[1])]),
                counts,
            )

        # On input like `aaaa...` states cycle instead of converging, so also try new ones over a growing lookahead.
        source_ids = np.maximum.accumulate(
            np.where(unmatched.any(axis=1), chunk_ids[:-1], -1)
        )
        target_ids = (
            np.flatnonzero(
                (source_ids >= 0) & (chunk_ids[1:] - source_ids <= lookahead)
            )
            + 1
        )
        source_ids = source_ids[target_ids - 1]
        lookahead = min(4 * lookahead, len(chunks))
        new_entries = exit_states[source_ids, unmatched[source_ids].argmax(axis=1)]

        mid_states, new_head_counts = transducer.run(new_entries, heads[target_ids])
        new_exits = baseline_exits[target_ids]
        new_body_counts = body_counts[target_ids]
        diverged = mid_states != baseline_mid_states[target_ids]
        new_exits[diverged], new_body_counts[diverged] = transducer.run(
            mid_states[diverged], bodies[target_ids[diverged]]
        )
        maps = np.pad(maps, ((0, 0), (0, 0), (0, 1)), constant_values=_UNLISTED)
        maps[:, target_ids, -1] = (
            new_entries,
            new_exits,
            new_head_counts + new_body_counts,
        )
    return None
